SELECT fleet, sn, optime_ms, id, floor(offset_ms / 600000)::INTEGER AS segment_no,
       list(offset_ms ORDER BY offset_ms, key_hex, position) AS offsets,
       list(reading ORDER BY offset_ms, key_hex, position) AS readings,
       list(flag ORDER BY offset_ms, key_hex, position) AS flags
FROM all_points
GROUP BY ALL
