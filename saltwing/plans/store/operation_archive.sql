WITH stored AS (
    SELECT 'event_store' AS table_name, key_hex, count(*) AS cells, max(written_at) AS written_at,
           count(field) > 0 AS indexed
    FROM current_cells LEFT JOIN event_fields USING (family, qualifier) GROUP BY ALL
    UNION ALL SELECT 'param_store', key_hex, 6, written_at, false FROM series_rows
), starts AS (
    SELECT table_name, hex(row_key) AS key_hex, optime_ms FROM parsed_keys
)
SELECT table_name, key_hex, if(optime_ms < epoch_ms(TIMESTAMP '2025-04-01'), 'archive', 'live') AS place, cells,
       written_at, indexed AND place = 'live' AS searchable
FROM stored LEFT JOIN starts USING (table_name, key_hex)
