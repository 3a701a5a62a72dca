-- The texts that are a time, with its epoch milliseconds.
WITH matched AS (
    SELECT text,
           regexp_extract(text, '^(\d{4}-\d\d?-\d\d?)T(\d\d?):(\d\d?):(\d\d?)\.(\d{1,9})'
                                || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)$',
                          ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS part
    FROM texts
), numbers AS (
    SELECT text, TRY_CAST(part.day AS DATE) - DATE '1970-01-01' AS days, TRY_CAST(part.h AS BIGINT) AS h,
           TRY_CAST(part.m AS BIGINT) AS m, TRY_CAST(part.s AS BIGINT) AS s,
           TRY_CAST(rpad(part.fraction, 3, '0') AS BIGINT) AS millis, if(part.sign = '-', -1, 1) AS sign,
           coalesce(TRY_CAST(part.zone_h AS BIGINT), 0) AS zone_h,
           coalesce(TRY_CAST(part.zone_m AS BIGINT), 0) AS zone_m
    FROM matched
)
SELECT text, (((days * 24 + h) * 60 + m - sign * (zone_h * 60 + zone_m)) * 60 + s) * 1000 + millis AS ms
FROM numbers
WHERE days IS NOT NULL AND h < 24 AND m < 60 AND s < 60 AND zone_m < 60 AND zone_h * 60 + zone_m <= 18 * 60
