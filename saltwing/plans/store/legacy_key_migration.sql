WITH moved AS (
    SELECT printf('%04X', hash % 100) || hex(encode(logical)) AS key_hex, family, qualifier, written_at, cell_value,
           'legacy' AS origin
    FROM legacy_cells JOIN parsed_keys USING (row_key) JOIN aircraft_hashes USING (fleet, sn)
    WHERE table_name = 'legacy_store'
), merged AS (
    SELECT * FROM moved
    UNION ALL SELECT * EXCLUDE (versions), 'store' FROM current_cells WHERE key_hex IN (SELECT key_hex FROM moved)
)
SELECT * FROM merged
QUALIFY row_number() OVER (PARTITION BY key_hex, family, qualifier
                           ORDER BY written_at DESC, origin DESC, cell_value DESC) = 1
