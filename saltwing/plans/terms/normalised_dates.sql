-- The date cells of the event table, each with its format and its text in that of the search collection.
WITH shaped AS (
    SELECT key_hex AS id, qualifier AS field, cell_value AS raw,
           '(?i)(january|february|march|april|may|june|july|august|september|october|november|december)' AS names,
           CASE WHEN regexp_full_match(raw, names || ' \d\d?, \d{4}') THEN 1
                WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d') THEN 2
                WHEN regexp_full_match(raw, names || ' \d\d?,\d{4}') THEN 3
                WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z') THEN 4
           END AS shape,
           CASE WHEN shape IS NOT NULL
                THEN try_strptime(raw, ['%B %d, %Y', '%Y-%m-%d', '%B %d,%Y', '%Y-%m-%dT%H:%M:%S.%gZ']) END AS instant
    FROM current_cells WHERE family = 'f' AND qualifier IN ('dated', 'received')
)
SELECT id, field, raw, if(instant IS NULL, NULL, shape) AS format_no,
       strftime(instant, '%Y-%m-%dT%H:%M:%S.%gZ') AS normalised
FROM shaped
