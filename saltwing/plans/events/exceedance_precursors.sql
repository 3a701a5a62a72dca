WITH totalled AS (
    SELECT *, count(*) OVER (PARTITION BY fleet, eid) AS exceedances FROM stored_events WHERE exceedance > 0
)
SELECT fleet, later.eid, earlier.eid AS precursor_eid, count(DISTINCT later.key_hex) AS preceded, exceedances,
       preceded / exceedances AS share
FROM totalled AS later JOIN stored_events AS earlier USING (fleet, sn, optime_ms)
WHERE later.offset_ms - earlier.offset_ms BETWEEN 1 AND 60000
GROUP BY fleet, later.eid, earlier.eid, exceedances
