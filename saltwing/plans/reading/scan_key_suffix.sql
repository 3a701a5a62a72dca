SELECT key_hex, written_at, rdf, param_id, (octet_length(offset_bytes) // 4)::INTEGER AS points
FROM series_rows
WHERE ends_with(key_hex, hex('|175|0'))
