-- Metrics table after replacing every day with events by fresh counts.
WITH fresh AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
         count(*) FILTER (WHERE device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL) AS nb_app_events,
         count(*) FILTER (WHERE device_type IS NULL AND platform IS NULL AND event_properties IS NULL) AS nb_web_events
  FROM event_store GROUP BY 1
)
SELECT date, nb_app_events, nb_web_events FROM metrics_store WHERE date NOT IN (SELECT date FROM fresh)
UNION ALL
SELECT date, nb_app_events, nb_web_events FROM fresh
