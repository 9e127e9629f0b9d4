-- Counts of 2025-04-20 (UTC).
SELECT DATE '2025-04-20' AS date,
       count(*) FILTER (WHERE device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL) AS nb_app_events,
       count(*) FILTER (WHERE device_type IS NULL AND platform IS NULL AND event_properties IS NULL) AS nb_web_events
FROM event_store
WHERE CAST(timezone('UTC', created_at) AS DATE) = DATE '2025-04-20'
GROUP BY 1
