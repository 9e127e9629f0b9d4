-- Both staged sources, every row kept.
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata, day
FROM app_staged
UNION ALL
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata, day
FROM web_staged
