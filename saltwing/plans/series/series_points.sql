SELECT key_hex, position, fleet, sn, optime_ms, id, offset_ms, optime_ms + offset_ms AS ts_ms, reading, flag
FROM all_points
