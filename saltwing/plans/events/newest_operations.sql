SELECT fleet, sn, (row_number() OVER (PARTITION BY fleet, sn ORDER BY optime_ms DESC))::INTEGER AS recency, optime_ms,
       count(*) AS events, optime_ms + min(offset_ms) AS first_ts_ms, optime_ms + max(offset_ms) AS last_ts_ms
FROM stored_events
GROUP BY fleet, sn, optime_ms
QUALIFY recency <= 3
