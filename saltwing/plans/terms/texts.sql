-- Every field of a line and every cell value. `typed` reads them.
SELECT unnest(string_split(line, chr(9))) AS text FROM event_lines
UNION SELECT cell_value FROM event_store
UNION SELECT cell_value FROM event_changes
