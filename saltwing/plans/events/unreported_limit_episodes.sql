SELECT * FROM torque_episodes AS episode
WHERE NOT EXISTS (
    SELECT 1 FROM stored_events AS event
    WHERE event.fleet = episode.fleet AND event.sn = episode.sn AND event.optime_ms = episode.optime_ms
      AND exceedance > 0 AND offset_ms BETWEEN from_ms::BIGINT - 60000 AND to_ms::BIGINT + 60000)
