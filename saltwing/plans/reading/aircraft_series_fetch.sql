SELECT request_id, chunk.optime_ms, chunk.id, count(DISTINCT key_hex) AS chunks,
       coalesce(list(offset_ms ORDER BY offset_ms, reading) FILTER (good), []) AS offsets,
       coalesce(list(reading ORDER BY offset_ms, reading) FILTER (good), []) AS readings
FROM requested_keys JOIN series_chunks AS chunk USING (key_hex) LEFT JOIN all_points USING (key_hex)
WHERE table_name = 'param_store'
GROUP BY request_id, chunk.optime_ms, chunk.id
