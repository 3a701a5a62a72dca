WITH facet_values AS (
    SELECT unnest(['event_type', 'event_func', 'exceedence']) AS field,
           unnest([event_type, event_func, exceedence::VARCHAR]) AS facet_value
    FROM event_documents WHERE source = 'changed'
)
SELECT field, facet_value, count(*) AS documents FROM facet_values WHERE facet_value IS NOT NULL GROUP BY ALL
