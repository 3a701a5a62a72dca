WITH scans AS (
    SELECT request_id, request_kind, coalesce(hex(start_key), '') AS low, coalesce(hex(stop_key), '') AS high
    FROM key_requests WHERE request_kind IN ('prefix', 'range')
)
SELECT request_id, count(key_hex) AS row_count, coalesce(sum(cells), 0)::BIGINT AS cell_count,
       min(key_hex) AS first_hex, max(key_hex) AS last_hex
FROM scans LEFT JOIN stored_rows ON table_name = 'event_store'
     AND if(request_kind = 'prefix', starts_with(key_hex, low), key_hex >= low AND (high = '' OR key_hex < high))
GROUP BY request_id
