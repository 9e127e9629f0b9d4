-- Every stored event with its kind.
SELECT id, created_at,
       CASE WHEN device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL THEN 'app' ELSE 'web' END AS kind
FROM event_store
