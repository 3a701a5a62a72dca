-- The rightly salted keys that each aircraft request finds.
SELECT request_id, table_name, hex(row_key) AS key_hex
FROM aircraft_requests JOIN parsed_keys USING (fleet, sn) JOIN aircraft_hashes USING (fleet, sn)
WHERE hex(row_key)[:4] = printf('%04X', hash % 100)
  AND (from_time IS NULL OR optime_ms * 1000 >= epoch_us(from_time))
  AND (to_time IS NULL OR optime_ms * 1000 < epoch_us(to_time))
