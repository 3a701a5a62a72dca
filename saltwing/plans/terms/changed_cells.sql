-- The cells after the whole change feed: each cell's last put, unless a deletion follows it.
WITH puts AS (
    SELECT key_hex, family, qualifier, cell_value, NULL::BIGINT AS last_seq FROM current_cells
    UNION ALL
    SELECT hex(row_key), family, qualifier, cell_value, seq FROM event_changes
    WHERE change_kind = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND cell_value IS NOT NULL
), last_puts AS (
    SELECT * FROM puts
    QUALIFY row_number() OVER (PARTITION BY key_hex, family, qualifier ORDER BY last_seq DESC NULLS LAST) = 1
)
SELECT * FROM last_puts AS put
WHERE NOT EXISTS (
    SELECT 1 FROM event_changes AS later
    WHERE hex(later.row_key) = put.key_hex AND (put.last_seq IS NULL OR later.seq > put.last_seq)
      AND (change_kind = 'delete_row'
           OR change_kind = 'delete_cell' AND later.family = put.family AND later.qualifier = put.qualifier))
