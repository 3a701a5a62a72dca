-- The maximal runs of torque samples above 100 that lie at most a minute apart.
WITH samples AS (
    SELECT fleet, sn, optime_ms, offset_ms, max(reading) AS reading
    FROM all_points WHERE good AND id = '175' GROUP BY ALL
), marked AS (
    SELECT *, lag(reading) OVER earlier > 100 AND offset_ms::BIGINT - lag(offset_ms) OVER earlier <= 60000 AS goes_on
    FROM samples WINDOW earlier AS (PARTITION BY fleet, sn, optime_ms ORDER BY offset_ms)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY fleet, sn, optime_ms ORDER BY offset_ms) AS episode
    FROM marked WHERE reading > 100
)
SELECT fleet, sn, optime_ms, min(offset_ms) AS from_ms, max(offset_ms) AS to_ms, count(*) AS samples,
       max(reading) AS peak, first(offset_ms ORDER BY reading DESC, offset_ms) AS peak_ms
FROM numbered
GROUP BY fleet, sn, optime_ms, episode
