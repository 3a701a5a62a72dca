SELECT key_hex, region, loaded_at, f[5] AS eventname, f[7] AS dur, f[8] AS exceedance, f[14] AS ldsdata, lines
FROM loaded_rows
