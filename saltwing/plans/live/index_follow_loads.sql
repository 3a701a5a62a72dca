WITH merged AS (
    SELECT * EXCLUDE (source) FROM event_documents WHERE source = 'merged'
), dates AS (
    SELECT id, max(normalised) FILTER (field = 'dated') AS dated, max(normalised) FILTER (field = 'received') AS received
    FROM normalised_dates GROUP BY id
)
SELECT * FROM merged FULL JOIN dates USING (id)
