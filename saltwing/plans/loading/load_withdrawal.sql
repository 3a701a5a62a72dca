WITH faulty AS (
    SELECT file_path FROM judged_lines WHERE verdict NOT IN ('accepted', 'header')
), versions AS (
    SELECT key_hex, family, qualifier, written_at, cell_value, NULL AS line, true AS stays FROM current_cells
    UNION ALL
    SELECT key_hex, family, qualifier, loaded_at, f[place], line, file_path NOT IN (FROM faulty)
    FROM (SELECT *, unnest(range(1, 15)) AS place FROM judged_lines WHERE verdict = 'accepted')
    JOIN event_fields USING (place)
), compared AS (
    SELECT key_hex, family, qualifier,
           first({'time': written_at, 'text': cell_value} ORDER BY written_at DESC, line DESC NULLS LAST) AS old,
           first({'time': written_at, 'text': cell_value} ORDER BY written_at DESC, line DESC NULLS LAST)
               FILTER (stays) AS new
    FROM versions GROUP BY ALL
)
SELECT key_hex,
       CASE WHEN count(new) = 0 THEN 'removed' WHEN bool_or(old IS DISTINCT FROM new) THEN 'restored' ELSE 'kept' END
           AS outcome,
       count(new) AS cells, count(*) - count(new) AS cells_removed, count(*) FILTER (old <> new) AS cells_restored,
       max(new.time) AS written_at, max(new.text) FILTER (family = 'f' AND qualifier = 'D') AS dur,
       max(new.text) FILTER (family = 'f' AND qualifier = 'X') AS exceedance,
       max(new.text) FILTER (family = 'f' AND qualifier = 'LD') AS ldsdata
FROM compared
GROUP BY key_hex
