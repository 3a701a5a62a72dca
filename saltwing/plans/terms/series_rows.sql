-- The latest version of each row of the series table.
SELECT hex(row_key) AS key_hex, * REPLACE (written_at::TIMESTAMP AS written_at)
FROM param_store
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC) = 1
