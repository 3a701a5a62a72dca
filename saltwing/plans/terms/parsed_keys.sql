-- The well-formed keys of each store table, with their pieces.
WITH stored AS (
    SELECT 'event_store' AS table_name, row_key, 2 AS salt_width FROM event_store
    UNION SELECT 'param_store', row_key, 2 FROM param_store
    UNION SELECT 'legacy_store', row_key, 4 FROM legacy_store WHERE regexp_matches(hex(row_key), '^(3[0-9]){3}7C')
), readable AS (
    SELECT *, try(decode(unhex(hex(row_key)[2 * salt_width + 1:]))) AS logical, string_split(logical, '|') AS piece
    FROM stored
)
SELECT table_name, row_key, logical, piece[1] AS fleet, piece[2] AS sn,
       try(9223372036854775807 - piece[3]::BIGINT) AS optime_ms, piece[4] AS id,
       TRY_CAST(piece[5] AS BIGINT) AS offset_ms
FROM readable
WHERE len(piece) = 5 AND regexp_full_match(piece[3], '\d{19}') AND regexp_full_match(piece[5], '-?\d{1,15}')
  AND optime_ms BETWEEN 0 AND 253402300799999
