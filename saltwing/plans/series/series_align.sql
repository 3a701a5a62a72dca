WITH offers AS (
    SELECT *, (floor(offset_ms / 30000)::BIGINT + unnest([0, 1, 2])) * 30000 AS tick_ms
    FROM all_points WHERE good AND id IN ('175', '120', '212')
)
SELECT fleet, sn, optime_ms, tick_ms, last(reading ORDER BY offset_ms, reading) FILTER (id = '175') AS torque,
       last(reading ORDER BY offset_ms, reading) FILTER (id = '120') AS temperature,
       last(reading ORDER BY offset_ms, reading) FILTER (id = '212') AS rotor_speed
FROM offers
WHERE tick_ms - offset_ms BETWEEN 0 AND 60000
GROUP BY ALL
