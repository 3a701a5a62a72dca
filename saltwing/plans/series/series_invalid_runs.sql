WITH samples AS (
    SELECT fleet, sn, optime_ms, id, offset_ms, bool_or(good) AS good FROM all_points GROUP BY ALL
), followed AS (
    SELECT *, min(if(good, offset_ms, NULL))
              OVER (PARTITION BY fleet, sn, optime_ms, id ORDER BY offset_ms DESC) AS recovered_ms
    FROM samples
)
SELECT fleet, sn, optime_ms, id, min(offset_ms) AS from_ms, max(offset_ms) AS to_ms, count(*) AS samples, recovered_ms
FROM followed
WHERE NOT good
GROUP BY ALL
