-- Each text as a 32-bit number and as a flag, null where it is not one.
SELECT text,
       CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(text) AS INTEGER) END AS number,
       CASE WHEN lower(trim(text, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(text, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS flag
FROM texts
