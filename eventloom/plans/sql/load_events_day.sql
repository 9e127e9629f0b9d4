-- Event table after replacing 2025-04-20 with that day's staged rows.
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata
FROM event_store
WHERE NOT (created_at >= TIMESTAMPTZ '2025-04-20 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-21 00:00:00+00')
UNION ALL
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata
FROM (SELECT * FROM app_staged UNION ALL BY NAME SELECT * FROM web_staged)
WHERE day = DATE '2025-04-20'
