WITH in_range AS (
    SELECT *, regexp_matches(key_hex, '^(..)*' || hex('312')) AS matched
    FROM stored_rows WHERE key_hex >= '003C' AND key_hex < '0050'
)
SELECT table_name, count(key_hex) AS range_rows, count(*) FILTER (matched) AS matched_rows,
       coalesce(sum(cells) FILTER (matched), 0)::BIGINT AS matched_cells
FROM (VALUES ('event_store'), ('param_store')) AS names(table_name) LEFT JOIN in_range USING (table_name)
GROUP BY table_name
