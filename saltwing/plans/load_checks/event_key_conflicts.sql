WITH accepted AS (
    SELECT key_hex, loaded_at, f[:14] AS f, loaded_at = max(loaded_at) OVER (PARTITION BY key_hex) AS latest
    FROM judged_lines WHERE verdict = 'accepted'
), differences AS (
    SELECT key_hex, place FROM (SELECT key_hex, unnest(f) AS text, unnest(range(1, 15)) AS place FROM accepted)
    GROUP BY ALL HAVING count(DISTINCT text) > 1
), names AS (
    SELECT key_hex, string_agg(name, ',' ORDER BY place) AS differing
    FROM differences JOIN event_fields USING (place) GROUP BY key_hex
)
SELECT key_hex, count(*) AS lines, count(DISTINCT f) AS variants, count(DISTINCT loaded_at) AS loads, differing,
       count(DISTINCT f) FILTER (latest) > 1 AS tied
FROM accepted JOIN names USING (key_hex)
GROUP BY key_hex, differing
