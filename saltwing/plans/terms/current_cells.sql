-- The latest version of each cell of the event table.
SELECT hex(row_key) AS key_hex, family, qualifier, max(written_at)::TIMESTAMP AS written_at,
       arg_max(cell_value, event_store.written_at) AS cell_value, count(DISTINCT event_store.written_at) AS versions
FROM event_store
GROUP BY row_key, family, qualifier
