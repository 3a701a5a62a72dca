WITH marked AS (
    SELECT *, if(offset_ms - lag(offset_ms) OVER in_time <= 30000, 0, 1) AS starts
    FROM stored_events WINDOW in_time AS (PARTITION BY fleet, sn, optime_ms ORDER BY offset_ms, key_hex)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY fleet, sn, optime_ms ORDER BY offset_ms, key_hex) AS burst FROM marked
)
SELECT fleet, sn, optime_ms, min(offset_ms) AS from_ms, max(offset_ms) AS to_ms,
       first(eid ORDER BY offset_ms, key_hex) AS first_eid, count(*) AS events, count(DISTINCT eid) AS distinct_eids,
       count(*) FILTER (exceedance > 0) AS exceedances
FROM numbered
GROUP BY fleet, sn, optime_ms, burst
HAVING count(*) > 1
