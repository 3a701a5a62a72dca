-- The rows of the event table that have a well-formed key.
SELECT hex(row_key) AS key_hex, fleet, keys.sn, optime_ms, keys.id AS eid, offset_ms, exceedence AS exceedance,
       duration, pilot_initiated, event_name
FROM parsed_keys AS keys LEFT JOIN event_documents AS docs ON source = 'stored' AND docs.id = hex(row_key)
WHERE table_name = 'event_store'
