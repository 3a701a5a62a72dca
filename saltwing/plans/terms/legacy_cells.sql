-- The latest version of each cell of the text-keyed table.
SELECT row_key, hex(row_key) AS key_hex, family, qualifier, written_at::TIMESTAMP AS written_at, cell_value
FROM legacy_store
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY written_at DESC) = 1
