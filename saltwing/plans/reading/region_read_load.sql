WITH regions AS (
    SELECT r::INTEGER AS region, if(r = 0, '', printf('%04X', 10 * r)) AS first_key,
           if(r = 9, NULL, printf('%04X', 10 * r + 10)) AS next_key
    FROM range(10) AS numbers(r)
), requests AS (
    SELECT request_kind AS kind, coalesce(hex(start_key), '') AS low, nullif(hex(stop_key), '') AS high
    FROM key_requests WHERE request_kind <> 'get' OR start_key IS NOT NULL
)
SELECT region, count(*) FILTER (kind = 'get') AS gets, count(*) FILTER (kind <> 'get') AS scans
FROM regions JOIN requests ON (next_key IS NULL OR low < next_key) AND CASE kind
    WHEN 'get' THEN low >= first_key
    WHEN 'prefix' THEN starts_with(greatest(low, first_key), low)
    WHEN 'range' THEN high IS NULL OR greatest(low, first_key) < high END
GROUP BY region
