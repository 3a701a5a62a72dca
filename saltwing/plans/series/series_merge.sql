WITH counted AS (
    SELECT fleet, sn, optime_ms, id, count(*) AS chunks FROM series_chunks GROUP BY ALL
), merged AS (
    SELECT fleet, sn, optime_ms, id, list(offset_ms ORDER BY offset_ms, key_hex, position) AS offsets,
           list(reading ORDER BY offset_ms, key_hex, position) AS readings,
           list(flag ORDER BY offset_ms, key_hex, position) AS flags
    FROM all_points GROUP BY ALL
)
SELECT counted.*, coalesce(offsets, []) AS offsets, coalesce(readings, []) AS readings, coalesce(flags, []) AS flags
FROM counted LEFT JOIN merged USING (fleet, sn, optime_ms, id)
