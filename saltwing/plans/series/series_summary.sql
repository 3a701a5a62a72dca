WITH figures AS (
    SELECT fleet, sn, optime_ms, id, count(*) AS points, count(*) FILTER (good) AS good_points,
           min(offset_ms) AS first_offset_ms, max(offset_ms) AS last_offset_ms,
           min(reading) FILTER (good) AS min_reading,
           max(reading) FILTER (good) AS max_reading, avg(reading) FILTER (good) AS mean_reading,
           stddev_pop(reading) FILTER (good) AS stddev_reading
    FROM all_points GROUP BY ALL
)
SELECT * REPLACE (coalesce(points, 0) AS points, coalesce(good_points, 0) AS good_points)
FROM (SELECT DISTINCT fleet, sn, optime_ms, id FROM series_chunks) LEFT JOIN figures USING (fleet, sn, optime_ms, id)
