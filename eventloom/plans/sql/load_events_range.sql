-- Event table after replacing every staged day.
WITH staged AS (SELECT * FROM app_staged UNION ALL BY NAME SELECT * FROM web_staged)
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata
FROM event_store
WHERE CAST(timezone('UTC', created_at) AS DATE) NOT IN (SELECT DISTINCT day FROM staged)
UNION ALL
SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
       event_properties, user_email, metadata
FROM staged
