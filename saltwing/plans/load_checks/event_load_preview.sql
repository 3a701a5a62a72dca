SELECT key_hex, qualifier, stored.cell_value AS stored_value, loaded.cell_value AS loaded_value,
       CASE WHEN stored.cell_value IS NULL THEN 'add' WHEN loaded.written_at >= stored.written_at THEN 'overwrite'
            ELSE 'stale' END AS effect
FROM loaded_cells AS loaded LEFT JOIN current_cells AS stored USING (key_hex, family, qualifier)
WHERE key_hex IN (SELECT key_hex FROM current_cells) AND stored.cell_value IS DISTINCT FROM loaded.cell_value
