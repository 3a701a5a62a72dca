WITH stored AS (
    SELECT key_hex, count(*) AS cells, max(cell_value) FILTER (family = 'f' AND qualifier = 'LD') AS ldsdata
    FROM current_cells GROUP BY key_hex
), bounds AS (
    SELECT *, coalesce(hex(start_key), '') AS low, coalesce(hex(stop_key), '') AS high FROM key_requests
), found AS (
    SELECT 'key' AS source, request_id, key_hex
    FROM bounds LEFT JOIN stored ON CASE request_kind
        WHEN 'get' THEN key_hex = hex(start_key)
        WHEN 'prefix' THEN starts_with(key_hex, low)
        WHEN 'range' THEN key_hex >= low AND (high = '' OR key_hex < high) END
    UNION ALL
    SELECT 'aircraft', request_id, key_hex
    FROM aircraft_requests LEFT JOIN (SELECT * FROM requested_keys WHERE table_name = 'event_store') USING (request_id)
)
SELECT source, request_id, count(key_hex) OVER (PARTITION BY source, request_id ORDER BY key_hex) AS position, key_hex,
       coalesce(cells, 0) AS cells, ldsdata
FROM found LEFT JOIN stored USING (key_hex)
