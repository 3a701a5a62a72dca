SELECT printf('%04X', hash % 256) || hex(encode(logical)) AS key_hex, family, qualifier,
       (hash % 256 // 8)::INTEGER AS region, written_at::TIMESTAMP AS written_at, cell_value
FROM event_store JOIN parsed_keys USING (row_key) JOIN aircraft_hashes USING (fleet, sn)
WHERE table_name = 'event_store'
QUALIFY row_number() OVER (PARTITION BY logical, family, qualifier ORDER BY written_at DESC, cell_value DESC) = 1
