-- The series rows that have a well-formed key.
SELECT decoded_rows.*, fleet, sn, optime_ms, id, offset_ms AS key_offset_ms,
       coalesce(float_values::DOUBLE[], int_values::DOUBLE[]) AS readings
FROM decoded_rows JOIN parsed_keys USING (row_key)
WHERE table_name = 'param_store'
