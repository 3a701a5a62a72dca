WITH cells AS (
    SELECT coalesce(list_max([r FOR r IN range(10) IF printf('%04X', 10 * r) <= key_hex]), 0)::INTEGER AS region,
           length(key_hex) // 2 + strlen(family) + strlen(qualifier) + 8 + strlen(cell_value) AS size
    FROM current_cells
)
SELECT region, count(*) AS cells, sum(size)::BIGINT AS bytes, bytes / 15032385536 AS fill, ceil(fill)::BIGINT AS parts
FROM cells
GROUP BY region
