-- One row per offset of each chunk.
SELECT *, coalesce(flag <> 0 AND isfinite(reading), false) AS good
FROM (SELECT key_hex, unnest(range(len(offsets)))::INTEGER AS position, fleet, sn, optime_ms, id,
             unnest(offsets) AS offset_ms, unnest(readings) AS reading, unnest(flags) AS flag
      FROM series_chunks)
WHERE position IS NOT NULL
