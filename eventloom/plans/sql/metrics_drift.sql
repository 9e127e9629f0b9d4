-- Days where stored and recomputed metrics differ.
WITH fresh AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
         count(*) FILTER (WHERE device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL) AS fresh_app,
         count(*) FILTER (WHERE device_type IS NULL AND platform IS NULL AND event_properties IS NULL) AS fresh_web
  FROM event_store GROUP BY 1
), stored AS (
  SELECT date, count(*) AS n_stored,
         arg_max(nb_app_events, (nb_app_events, nb_web_events)) AS stored_app,
         arg_max(nb_web_events, (nb_app_events, nb_web_events)) AS stored_web
  FROM metrics_store GROUP BY date
)
SELECT coalesce(s.date, f.date) AS date, coalesce(s.n_stored, 0) AS n_stored, s.stored_app, s.stored_web, f.fresh_app, f.fresh_web
FROM stored s FULL OUTER JOIN fresh f ON s.date = f.date
WHERE s.date IS NULL OR f.date IS NULL OR s.n_stored > 1 OR s.stored_app <> f.fresh_app OR s.stored_web <> f.fresh_web
