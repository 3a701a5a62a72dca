SELECT stored.table_name, key_hex, CASE WHEN length(key_hex) >= 4 THEN ('0x' || key_hex[:4])::INTEGER END AS salt,
       row_key IS NOT NULL AS well_formed, fleet, sn, optime_ms, id, offset_ms
FROM stored_rows AS stored
LEFT JOIN parsed_keys AS parsed ON parsed.table_name = stored.table_name AND hex(row_key) = key_hex
WHERE stored.table_name <> 'legacy_store'
