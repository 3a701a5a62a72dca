SELECT key_hex, param_id, offsets, float_values, int_values, flags, wide_flags FROM decoded_rows
