-- The cells that the winning lines make.
SELECT key_hex, qualifier, family, region, loaded_at AS written_at, f[place] AS cell_value
FROM (SELECT *, unnest(range(1, 15)) AS place FROM loaded_rows) JOIN event_fields USING (place)
