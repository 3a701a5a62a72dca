WITH checked AS (
    SELECT key_hex, [
        if(key_hex[:4] <> printf('%04X', hash % 100), 'wrong_salt', NULL),
        if(count(*) OVER (PARTITION BY key_hex[5:]) > 1, 'twin', NULL),
        if(coalesce(mapped, 0) < 14, 'cells_missing', NULL),
        if(docs.sn <> event.sn, 'sn_differs', NULL),
        if(event_id <> eid, 'eid_differs', NULL),
        if(optime IS NOT NULL AND start.ms IS DISTINCT FROM optime_ms, 'optime_differs', NULL),
        if("timestamp" IS NOT NULL AND instant.ms IS DISTINCT FROM optime_ms + offset_ms, 'ts_differs', NULL)
    ] AS findings
    FROM stored_events AS event
    JOIN aircraft_hashes USING (fleet, sn)
    LEFT JOIN (SELECT key_hex, count(*) AS mapped FROM current_cells JOIN event_fields USING (family, qualifier)
               GROUP BY key_hex) USING (key_hex)
    LEFT JOIN event_documents AS docs ON source = 'stored' AND id = key_hex
    LEFT JOIN times AS start ON start.text = optime
    LEFT JOIN times AS instant ON instant.text = "timestamp"
)
SELECT key_hex, unnest([finding FOR finding IN coalesce(findings, ['malformed']) IF finding IS NOT NULL]) AS finding
FROM stored_rows LEFT JOIN checked USING (key_hex)
WHERE table_name = 'event_store'
