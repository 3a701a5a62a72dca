WITH probes AS (
    SELECT * FROM stored_events
    JOIN (SELECT DISTINCT fleet, sn, optime_ms, id FROM series_chunks) USING (fleet, sn, optime_ms)
    WHERE exceedance > 0
), paired AS (
    SELECT probe.key_hex, id, exceedance, reading, probe.offset_ms - point.offset_ms AS age, good AND age >= 0 AS known
    FROM probes AS probe LEFT JOIN all_points AS point USING (fleet, sn, optime_ms, id)
)
SELECT key_hex, id, exceedance, first(reading ORDER BY age, reading DESC) FILTER (known) AS reading,
       min(age) FILTER (known) AS age_ms
FROM paired
GROUP BY key_hex, id, exceedance
