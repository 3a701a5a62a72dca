SELECT key_hex, region, fleet, loaded_at, optime_ms, ts_ms, f[1] AS rdf, sn, f[3] AS optime, f[4] AS eid,
       f[5] AS eventname, f[6] AS ts, f[7] AS dur, f[8] AS exceedance, f[9] AS pilot, f[10] AS haslds,
       f[11] AS eventtype, f[12] AS eventfunc, f[13] AS inseridx, f[14] AS ldsdata
FROM loaded_rows
