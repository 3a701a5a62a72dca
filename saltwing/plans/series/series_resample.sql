SELECT fleet, sn, optime_ms, id, floor(offset_ms / 60000)::INTEGER AS minute_no, count(*) AS points,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading,
       last(reading ORDER BY offset_ms, reading) AS last_reading
FROM all_points
WHERE good
GROUP BY ALL
