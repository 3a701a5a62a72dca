SELECT key_hex, max(cell_value) FILTER (family = 'f' AND qualifier = 'LD') AS ldsdata, count(*) AS cells
FROM legacy_cells
WHERE row_key >= '06'::BLOB AND row_key < '08'::BLOB AND regexp_matches(key_hex, '^(..)*' || hex('312'))
GROUP BY key_hex
