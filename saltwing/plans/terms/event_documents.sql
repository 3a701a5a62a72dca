-- The typed documents of four tables: the one 'stored', that one 'changed' by the feed, the one 'loaded', and the
-- stored and the loaded one 'merged'.
WITH cells AS (
    SELECT 'stored' AS source, key_hex, family, qualifier, cell_value FROM current_cells
    UNION ALL SELECT 'changed', key_hex, family, qualifier, cell_value FROM changed_cells
    UNION ALL SELECT 'loaded', key_hex, family, qualifier, cell_value FROM loaded_cells
    UNION ALL SELECT 'merged', key_hex, family, qualifier, cell_value FROM merged_cells
)
SELECT source, key_hex AS id,
       max(text) FILTER (qualifier = 'F') AS rdf_name, max(text) FILTER (qualifier = 'SN') AS sn,
       max(text) FILTER (qualifier = 'OT') AS optime, max(text) FILTER (qualifier = 'EI') AS event_id,
       max(text) FILTER (qualifier = 'EN') AS event_name, max(text) FILTER (qualifier = 'T') AS "timestamp",
       max(number) FILTER (qualifier = 'D') AS duration, max(number) FILTER (qualifier = 'X') AS exceedence,
       max(flag) FILTER (qualifier = 'PI') AS pilot_initiated, max(flag) FILTER (qualifier = 'HL') AS has_lds,
       max(text) FILTER (qualifier = 'ET') AS event_type, max(text) FILTER (qualifier = 'EF') AS event_func,
       max(number) FILTER (qualifier = 'II') AS insert_idx, max(text) FILTER (qualifier = 'LD') AS lds_data
FROM cells JOIN event_fields USING (family, qualifier) JOIN typed ON text = cell_value
GROUP BY source, key_hex
