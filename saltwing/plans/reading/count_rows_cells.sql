SELECT table_name, count(key_hex) AS row_count, coalesce(sum(cells), 0)::BIGINT AS cell_count
FROM (VALUES ('event_store'), ('legacy_store'), ('param_store')) AS names(table_name)
LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name
