SELECT hex(row_key) AS key_hex, family, qualifier, written_at::TIMESTAMP AS written_at,
       lag(cell_value) OVER (PARTITION BY row_key, family, qualifier ORDER BY written_at) AS old_value,
       cell_value AS new_value
FROM event_store
QUALIFY old_value <> new_value
