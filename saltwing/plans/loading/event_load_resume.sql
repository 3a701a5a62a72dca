SELECT fleet, loaded_at, count(*) AS lines, count(*) FILTER (verdict = 'header') AS headers,
       count(*) FILTER (verdict NOT IN ('header', 'accepted')) AS rejected, count(key_hex) AS accepted,
       count(DISTINCT key_hex) AS row_keys,
       (SELECT count(*) FROM loaded_rows AS won
        WHERE won.fleet = load.fleet AND won.loaded_at = load.loaded_at) AS rows_current
FROM judged_lines AS load
GROUP BY fleet, loaded_at
