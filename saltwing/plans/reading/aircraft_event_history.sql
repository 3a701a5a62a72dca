SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY key_hex) AS position, key_hex, optime_ms, eid,
       optime_ms + offset_ms AS ts_ms, event_name AS eventname
FROM requested_keys JOIN stored_events USING (key_hex)
WHERE table_name = 'event_store'
