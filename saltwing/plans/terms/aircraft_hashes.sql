-- The absolute string hash of every aircraft; modulo a number of salts it is the salt.
WITH aircraft AS (
    SELECT fleet, string_split(line, chr(9))[2] AS sn FROM event_lines UNION SELECT fleet, sn FROM parsed_keys
), units AS (
    SELECT fleet, sn, [unicode((fleet || sn)[i])::BIGINT FOR i IN range(1, length(fleet || sn) + 1)] AS codes,
           flatten([if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + c % 1024]) FOR c IN codes]) AS utf16
    FROM aircraft
), hashed AS (
    SELECT fleet, sn, list_reduce(utf16, lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) AS h FROM units
)
SELECT fleet, sn, if(h >= 2147483648, 4294967296 - h, h) AS hash FROM hashed
