WITH hashes AS (
    SELECT list(hash) AS hashes FROM stored_events JOIN aircraft_hashes USING (fleet, sn)
), placed AS (
    SELECT spec_id, salts_per_region, unnest((SELECT hashes FROM hashes)) % salts AS salt FROM valid_specs
), filled AS (
    SELECT spec_id, count(DISTINCT salt) AS used, count(*) AS keys
    FROM placed GROUP BY spec_id, salt // salts_per_region
)
SELECT spec_id, salts::INTEGER AS salts, coalesce(sum(used), 0)::INTEGER AS used_salts,
       count(keys)::INTEGER AS used_regions,
       coalesce(max(keys), 0) AS max_region_rows, if(count(keys) = regions, min(keys), 0) AS min_region_rows,
       max(keys) * regions / sum(keys) AS skew
FROM valid_specs LEFT JOIN filled USING (spec_id)
GROUP BY spec_id, salts, regions
