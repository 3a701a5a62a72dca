-- Every event line with its fields, its verdict and, if it is accepted, its key.
WITH split AS (
    SELECT file_path, fleet, loaded_at::TIMESTAMP AS loaded_at, line, string_split(line, chr(9)) AS f, f[2] AS sn
    FROM event_lines
)
SELECT split.*, start.ms AS optime_ms, event.ms AS ts_ms, (hash % 100)::INTEGER AS salt,
       CASE WHEN len(f) < 14 THEN 'short_line' WHEN f[3] = 'OPTIME' THEN 'header'
            WHEN start.ms IS NULL THEN 'bad_optime' WHEN start.ms < 0 THEN 'before_1970'
            WHEN event.ms IS NULL THEN 'bad_ts' ELSE 'accepted' END AS verdict,
       CASE WHEN verdict = 'accepted' THEN printf('%04X', salt) || hex(encode(
            concat_ws('|', fleet, sn, 9223372036854775807 - start.ms::HUGEINT, f[4], event.ms - start.ms)))
       END AS key_hex
FROM split
LEFT JOIN aircraft_hashes USING (fleet, sn)
LEFT JOIN times AS start ON start.text = f[3]
LEFT JOIN times AS event ON event.text = f[6]
