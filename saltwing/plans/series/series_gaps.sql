WITH steps AS (
    SELECT fleet, sn, optime_ms, id, offset_ms AS from_ms,
           lead(offset_ms) OVER (PARTITION BY fleet, sn, optime_ms, id ORDER BY offset_ms) AS to_ms
    FROM all_points
)
SELECT *, to_ms::BIGINT - from_ms AS gap_ms FROM steps WHERE gap_ms > 60000
