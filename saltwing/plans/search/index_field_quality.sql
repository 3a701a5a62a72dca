WITH judged AS (
    SELECT *, text <> '' AND (name IN ('dur', 'exceedance', 'inseridx') AND number IS NULL
                              OR name IN ('pilot', 'haslds') AND flag IS NULL) AS misfit
    FROM current_cells LEFT JOIN event_fields USING (family, qualifier) JOIN typed ON text = cell_value
)
SELECT family, qualifier, field, count(*) AS cells, count(*) FILTER (text = '') AS empty_cells,
       count(*) FILTER (misfit) AS unconvertible, min(text) FILTER (misfit) AS bad_example
FROM judged
GROUP BY ALL
