WITH texts_of_fields AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM event_documents WHERE source IN ('stored', 'changed'))
    UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (source, id))))
), compared AS (
    SELECT id, field, bool_or(source = 'stored') AS indexed, bool_or(source = 'changed') AS alive,
           max(content) FILTER (source = 'stored') IS DISTINCT FROM max(content) FILTER (source = 'changed') AS differs
    FROM texts_of_fields GROUP BY id, field
)
SELECT id, CASE WHEN NOT indexed THEN 'missing' WHEN NOT alive THEN 'orphan' ELSE 'stale' END AS drift,
       coalesce(list(field ORDER BY field) FILTER (indexed AND alive), []) AS fields
FROM compared
WHERE differs OR NOT (indexed AND alive)
GROUP BY id, indexed, alive
