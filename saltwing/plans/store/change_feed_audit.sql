WITH changes AS (
    SELECT seq, changed_at::TIMESTAMP::DATE AS day, count(*) AS copies,
           change_kind = 'delete_row' OR family IS NOT NULL AND qualifier IS NOT NULL
               AND (change_kind = 'delete_cell' OR change_kind = 'put' AND cell_value IS NOT NULL) AS has_effect
    FROM event_changes GROUP BY ALL
), stepped AS (
    SELECT *, coalesce(seq - lag(seq) OVER (ORDER BY seq) - 1, 0) AS skipped FROM changes
)
SELECT day, count(*) AS changes, sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (NOT has_effect) AS without_effect,
       sum(skipped)::BIGINT AS missing, min(seq) AS first_seq, max(seq) AS last_seq
FROM stepped
GROUP BY day
