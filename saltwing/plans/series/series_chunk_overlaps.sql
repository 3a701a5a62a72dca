WITH spans AS (
    SELECT fleet, sn, optime_ms, id, key_hex, min(offset_ms) AS low, max(offset_ms) AS high FROM all_points GROUP BY ALL
), pairs AS (
    SELECT a.key_hex AS first_hex, b.key_hex AS second_hex,
           greatest(a.low, b.low) AS from_ms, least(a.high, b.high) AS to_ms
    FROM spans AS a JOIN spans AS b USING (fleet, sn, optime_ms, id) WHERE a.key_hex < b.key_hex AND from_ms <= to_ms
), shared AS (
    SELECT a.key_hex AS first_hex, b.key_hex AS second_hex, count(DISTINCT offset_ms) AS offsets,
           count(DISTINCT offset_ms) FILTER (a.good AND b.good AND a.reading <> b.reading) AS differing
    FROM all_points AS a JOIN all_points AS b USING (fleet, sn, optime_ms, id, offset_ms)
    WHERE a.key_hex < b.key_hex GROUP BY ALL
)
SELECT pairs.*, coalesce(offsets, 0) AS shared_offsets, coalesce(differing, 0) AS conflicts
FROM pairs LEFT JOIN shared USING (first_hex, second_hex)
