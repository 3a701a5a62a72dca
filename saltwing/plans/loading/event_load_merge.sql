WITH versions AS (
    SELECT key_hex, family, qualifier, written_at, cell_value, false AS loaded FROM current_cells
    UNION ALL SELECT key_hex, family, qualifier, written_at, cell_value, true FROM loaded_cells
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY key_hex, family, qualifier ORDER BY written_at DESC, loaded DESC) = 1 AS wins
    FROM versions
)
SELECT key_hex, CASE WHEN bool_and(loaded) THEN 'load' WHEN bool_or(loaded) THEN 'both' ELSE 'store' END AS origin,
       count(*) FILTER (wins) AS cells, count(*) FILTER (wins AND loaded) AS cells_from_load,
       max(written_at) AS written_at, max(cell_value) FILTER (wins AND family = 'f' AND qualifier = 'D') AS dur,
       max(cell_value) FILTER (wins AND family = 'f' AND qualifier = 'X') AS exceedance,
       max(cell_value) FILTER (wins AND family = 'f' AND qualifier = 'LD') AS ldsdata
FROM ranked
GROUP BY key_hex
