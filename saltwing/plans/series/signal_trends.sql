WITH levels AS (
    SELECT fleet, sn, id, optime_ms, avg(reading) AS level FROM all_points WHERE good GROUP BY ALL
)
SELECT fleet, sn, id, count(*) AS operations, avg(level) AS mean_level,
       regr_slope(level, optime_ms / 86400000) AS slope_per_day, arg_max(level, optime_ms) AS latest_level
FROM levels
GROUP BY fleet, sn, id
HAVING count(*) >= 3
