-- Staged rows of 2025-04-20 read back with their source.
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata, day, 'app_events' AS source
FROM app_staged WHERE day = DATE '2025-04-20'
UNION ALL
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata, day, 'web_events' AS source
FROM web_staged WHERE day = DATE '2025-04-20'
