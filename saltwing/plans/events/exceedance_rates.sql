WITH months AS (
    SELECT fleet, sn, strftime(make_timestamp(optime_ms * 1000), '%Y-%m') AS op_month,
           count(DISTINCT optime_ms) AS operations, count(*) AS events, count(*) FILTER (exceedance > 0) AS exceedances,
           count(*) FILTER (exceedance > 0 AND pilot_initiated) AS pilot_initiated,
           coalesce(sum(duration) FILTER (exceedance > 0), 0)::BIGINT AS seconds
    FROM stored_events GROUP BY ALL
)
SELECT *, exceedances / operations AS rate,
       (rank() OVER (PARTITION BY fleet, op_month ORDER BY exceedances / operations DESC))::INTEGER AS fleet_rank
FROM months
