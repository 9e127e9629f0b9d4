-- Staged rows the null-based rule places in the other source.
SELECT 'app_events' AS source, day, id FROM app_staged
WHERE device_type IS NULL AND platform IS NULL AND event_properties IS NULL
UNION ALL
SELECT 'web_events', day, id FROM web_staged
WHERE device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL
