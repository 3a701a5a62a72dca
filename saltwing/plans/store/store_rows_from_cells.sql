WITH gathered AS (
    SELECT key_hex, map_from_entries(list((name, cell_value)) FILTER (name IS NOT NULL)) AS m,
           list(family || ':' || qualifier ORDER BY family || ':' || qualifier) FILTER (name IS NULL) AS others,
           max(written_at) AS written_at
    FROM current_cells LEFT JOIN event_fields USING (family, qualifier) GROUP BY key_hex
)
SELECT key_hex, m['rdf'] AS rdf, m['sn'] AS sn, m['optime'] AS optime, m['eid'] AS eid, m['eventname'] AS eventname,
       m['ts'] AS ts, m['dur'] AS dur, m['exceedance'] AS exceedance, m['pilot'] AS pilot, m['haslds'] AS haslds,
       m['eventtype'] AS eventtype, m['eventfunc'] AS eventfunc, m['inseridx'] AS inseridx, m['ldsdata'] AS ldsdata,
       coalesce(gathered.others, []) AS other_cells, written_at
FROM gathered
