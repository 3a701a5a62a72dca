SELECT (row_number() OVER (ORDER BY exceedence DESC NULLS LAST, duration DESC, id))::INTEGER AS position, id, sn,
       event_name, "timestamp", event_type, exceedence, duration, count(*) OVER () AS total_hits
FROM event_documents
WHERE source = 'stored' AND event_type IN ('WARNING', 'CAUTION') AND has_lds AND duration BETWEEN 10 AND 3600
QUALIFY position <= 100
