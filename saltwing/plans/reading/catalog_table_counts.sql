WITH counted(table_name, row_count, filled) AS (
    SELECT 'region', (SELECT count(*) FROM region), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM region)
    UNION ALL SELECT 'nation', (SELECT count(*) FROM nation), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM nation)
    UNION ALL SELECT 'customer', (SELECT count(*) FROM customer), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM customer)
    UNION ALL SELECT 'supplier', (SELECT count(*) FROM supplier), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM supplier)
    UNION ALL SELECT 'part', (SELECT count(*) FROM part), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM part)
    UNION ALL SELECT 'orders', (SELECT count(*) FROM orders), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM orders)
    UNION ALL SELECT 'lineitem', (SELECT count(*) FROM lineitem), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM lineitem)
    UNION ALL SELECT 'events', (SELECT count(*) FROM events), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM events)
    UNION ALL SELECT 'documents', (SELECT count(*) FROM documents), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM documents)
    UNION ALL SELECT 'embeddings', (SELECT count(*) FROM embeddings), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM embeddings)
    UNION ALL SELECT 'pages', (SELECT count(*) FROM pages), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM pages)
    UNION ALL SELECT 'benchmark', (SELECT count(*) FROM benchmark), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM benchmark)
    UNION ALL SELECT 'labels', (SELECT count(*) FROM labels), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM labels)
    UNION ALL SELECT 'conversations', (SELECT count(*) FROM conversations), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM conversations)
)
SELECT table_name, row_count, len(filled)::INTEGER AS column_count, list_sum(filled)::BIGINT AS cell_count FROM counted
