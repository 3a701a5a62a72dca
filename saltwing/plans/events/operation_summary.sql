WITH of_events AS (
    SELECT fleet, sn, optime_ms, count(*) AS events, count(*) FILTER (exceedance > 0) AS exceedances,
           max(offset_ms) AS last_event_ms
    FROM stored_events GROUP BY ALL
), of_series AS (
    SELECT fleet, sn, optime_ms, count(DISTINCT id) AS signals, count(position) AS points,
           count(*) FILTER (good) AS good_points, max(offset_ms) AS last_point_ms
    FROM series_chunks LEFT JOIN all_points USING (key_hex, fleet, sn, optime_ms, id) GROUP BY ALL
)
SELECT fleet, sn, optime_ms, coalesce(of_events.events, 0) AS events, coalesce(exceedances, 0) AS exceedances,
       coalesce(signals, 0) AS signals, coalesce(points, 0) AS points, coalesce(good_points, 0) AS good_points,
       greatest(last_event_ms, last_point_ms) AS last_offset_ms,
       CASE WHEN of_series.signals IS NULL THEN 'events_only' WHEN of_events.events IS NULL THEN 'series_only'
            ELSE 'both' END AS coverage
FROM of_events FULL JOIN of_series USING (fleet, sn, optime_ms)
