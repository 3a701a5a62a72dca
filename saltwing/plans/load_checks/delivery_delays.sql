WITH operations AS (
    SELECT fleet, sn, (epoch_us(min(loaded_at)) / 1000 - optime_ms) / 86400000 AS delay_days,
           count(DISTINCT loaded_at) AS loads
    FROM judged_lines WHERE verdict = 'accepted' GROUP BY fleet, sn, optime_ms
)
SELECT fleet, sn, count(*) AS operations, count(*) FILTER (delay_days > 14) AS late_operations,
       count(*) FILTER (loads > 1) AS resent_operations, avg(delay_days) AS mean_delay_days,
       max(delay_days) AS max_delay_days
FROM operations
GROUP BY fleet, sn
