SELECT fleet, sn, optime_ms, ts_ms, f[4] AS eid, f[5] AS eventname,
       count(DISTINCT key_hex) OVER (PARTITION BY fleet, sn, optime_ms) AS operation_events,
       max(loaded_at) OVER (PARTITION BY fleet, sn) AS last_loaded_at
FROM judged_lines
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY fleet, sn ORDER BY optime_ms DESC, ts_ms DESC, loaded_at DESC, line DESC) = 1
