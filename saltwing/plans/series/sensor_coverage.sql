WITH flown AS (
    SELECT fleet, sn, count(DISTINCT optime_ms) AS operations FROM series_chunks GROUP BY ALL
), recorded AS (
    SELECT fleet, sn, id, count(DISTINCT optime_ms) FILTER (good) AS usable_operations, count(*) AS points,
           avg(good::INTEGER) AS good_share, max(optime_ms) FILTER (good) AS last_usable_ms
    FROM all_points GROUP BY ALL
)
SELECT fleet, sn, id, operations, coalesce(usable_operations, 0) AS usable_operations, coalesce(points, 0) AS points,
       good_share, last_usable_ms
FROM (SELECT DISTINCT fleet, sn, id FROM series_chunks)
JOIN flown USING (fleet, sn)
LEFT JOIN recorded USING (fleet, sn, id)
