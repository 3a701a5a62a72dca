SELECT event.key_hex, id, count(*) AS points, min(reading) AS min_reading, max(reading) AS max_reading,
       avg(reading) FILTER (point.offset_ms < event.offset_ms) AS mean_before,
       avg(reading) FILTER (point.offset_ms >= event.offset_ms) AS mean_after
FROM stored_events AS event JOIN all_points AS point USING (fleet, sn, optime_ms)
WHERE good AND abs(point.offset_ms - event.offset_ms) <= 30000
GROUP BY event.key_hex, id
