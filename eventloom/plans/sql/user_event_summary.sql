-- Per identified user: counts by kind, first and last activity, devices.
SELECT user_id,
       count(*) FILTER (WHERE device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL) AS n_app,
       count(*) FILTER (WHERE device_type IS NULL AND platform IS NULL AND event_properties IS NULL) AS n_web,
       min(created_at) AS first_at, max(created_at) AS last_at,
       count(DISTINCT device_id) AS n_devices
FROM event_store WHERE user_id IS NOT NULL GROUP BY user_id
