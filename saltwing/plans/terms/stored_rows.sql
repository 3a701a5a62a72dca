-- Each key of each store table with its number of cells.
SELECT 'event_store' AS table_name, key_hex, count(*) AS cells FROM current_cells GROUP BY ALL
UNION ALL SELECT 'legacy_store', key_hex, count(*) FROM legacy_cells GROUP BY ALL
UNION ALL SELECT DISTINCT 'param_store', hex(row_key), 6 FROM param_store
