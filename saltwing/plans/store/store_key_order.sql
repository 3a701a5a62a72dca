SELECT key_hex, row_number() OVER (ORDER BY key_hex) AS row_position, cells,
       (sum(cells) OVER (ORDER BY key_hex) - cells + 1)::BIGINT AS first_cell_position
FROM stored_rows
WHERE table_name = 'event_store'
