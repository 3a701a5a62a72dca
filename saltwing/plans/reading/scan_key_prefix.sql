SELECT * EXCLUDE (row_key) FROM legacy_cells WHERE starts_with(key_hex, hex('04'))
