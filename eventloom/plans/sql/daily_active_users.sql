-- Distinct identified users per UTC day on app, on web and overall.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
       count(DISTINCT user_id) FILTER (WHERE device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL) AS app_users,
       count(DISTINCT user_id) FILTER (WHERE device_type IS NULL AND platform IS NULL AND event_properties IS NULL) AS web_users,
       count(DISTINCT user_id) AS all_users
FROM event_store WHERE user_id IS NOT NULL GROUP BY 1
