-- The winning line of each key, and how many lines the key has.
SELECT *, (salt // 10)::INTEGER AS region, count(*) OVER (PARTITION BY key_hex) AS lines
FROM judged_lines
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY key_hex ORDER BY loaded_at DESC, line DESC) = 1
