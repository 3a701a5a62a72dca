SELECT table_name, TRY_CAST('0x' || key_hex[:2] AS INTEGER) AS first_byte, count(*) AS row_count,
       sum(cells)::BIGINT AS cell_count
FROM stored_rows
WHERE first_byte BETWEEN 9 AND 13 OR first_byte BETWEEN 32 AND 126
GROUP BY ALL
