SELECT fleet, floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(DISTINCT key_hex) AS events,
       count(DISTINCT key_hex) FILTER (number > 0) AS exceedances
FROM judged_lines JOIN typed ON text = f[8]
WHERE verdict = 'accepted'
GROUP BY ALL
