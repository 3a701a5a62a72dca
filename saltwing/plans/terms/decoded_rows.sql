-- The series rows with their bytes read as lists. A float is put together from its sign, exponent and fraction.
WITH bytes AS (
    SELECT *, [('0x' || b)::INTEGER FOR b IN regexp_extract_all(hex(flag_bytes), '..')] AS flags,
           [('0x' || w[3:4] || w[1:2])::INTEGER FOR w IN regexp_extract_all(hex(flag_bytes), '.{4}')] AS wide_flags,
           [('0x' || w[7:8] || w[5:6] || w[3:4] || w[1:2])::BIGINT
            FOR w IN regexp_extract_all(hex(offset_bytes), '.{8}')] AS offset_words,
           [('0x' || w[7:8] || w[5:6] || w[3:4] || w[1:2])::BIGINT
            FOR w IN regexp_extract_all(hex(value_bytes), '.{8}')] AS value_words
    FROM series_rows
)
SELECT *, [(w - (w >> 31) * 4294967296)::INTEGER FOR w IN offset_words] AS offsets,
       CASE WHEN param_id <> '1' THEN [(w - (w >> 31) * 4294967296)::INTEGER FOR w IN value_words] END AS int_values,
       CASE WHEN param_id = '1' THEN [((1 - 2 * (w >> 31)) * CASE (w >> 23) & 255
                WHEN 255 THEN if(w & 8388607 = 0, 'inf', 'nan')::DOUBLE
                WHEN 0 THEN (w & 8388607) * pow(2, -149)
                ELSE ((w & 8388607) + 8388608) * pow(2, ((w >> 23) & 255) - 150) END)::FLOAT
            FOR w IN value_words] END AS float_values
FROM bytes
