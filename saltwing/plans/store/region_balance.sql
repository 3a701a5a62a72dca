WITH placed AS (
    SELECT stored.table_name, fleet, sn,
           coalesce(list_max([r FOR r IN range(10) IF printf('%04X', 10 * r) <= key_hex]), 0) AS region
    FROM stored_rows AS stored
    LEFT JOIN parsed_keys AS parsed ON parsed.table_name = stored.table_name AND hex(row_key) = key_hex
), counted AS (
    SELECT table_name, region, fleet, sn, count(*) AS keys FROM placed GROUP BY ALL
), regions AS (
    SELECT table_name, unnest(range(10)) AS region FROM (VALUES ('event_store'), ('param_store')) AS names(table_name)
)
SELECT table_name, region::INTEGER AS region, coalesce(sum(keys), 0)::BIGINT AS row_count, count(sn) AS aircraft,
       coalesce(max(keys) FILTER (sn IS NOT NULL), 0) AS top_aircraft_rows,
       coalesce(sum(keys) / sum(sum(keys)) OVER (PARTITION BY table_name), 0) AS share
FROM regions LEFT JOIN counted USING (table_name, region)
GROUP BY table_name, region
