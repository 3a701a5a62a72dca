SELECT request_id, count(key_hex) > 0 AS found, count(key_hex) AS cells,
       max(cell_value) FILTER (family = 'f' AND qualifier = 'EN') AS eventname,
       max(cell_value) FILTER (family = 'f' AND qualifier = 'T') AS ts,
       max(cell_value) FILTER (family = 'f' AND qualifier = 'LD') AS ldsdata
FROM key_requests LEFT JOIN current_cells ON key_hex = hex(start_key)
WHERE request_kind = 'get'
GROUP BY request_id
