WITH hit_values AS (
    SELECT unnest(['sn', 'event_name', 'event_type', 'event_func', 'pilot_initiated']) AS field,
           unnest([sn, event_name, event_type, event_func, pilot_initiated::VARCHAR]) AS facet_value
    FROM event_documents WHERE source = 'stored' AND exceedence >= 1
)
SELECT field, facet_value, count(*) AS hits,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, facet_value) AS position
FROM hit_values
WHERE facet_value IS NOT NULL
GROUP BY field, facet_value
