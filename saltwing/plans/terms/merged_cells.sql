-- The cells of the event table once all lines are loaded into it. At equal times the load wins.
SELECT * FROM (
    SELECT key_hex, family, qualifier, written_at, cell_value, false AS loaded FROM current_cells
    UNION ALL SELECT key_hex, family, qualifier, written_at, cell_value, true FROM loaded_cells
)
QUALIFY row_number() OVER (PARTITION BY key_hex, family, qualifier ORDER BY written_at DESC, loaded DESC) = 1
