-- Ids used by more than one stored row.
WITH v AS (
  SELECT id, count(*) AS n FROM event_store WHERE id IS NOT NULL
  GROUP BY id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
           event_properties, user_email, metadata
)
SELECT id, sum(n) AS n_rows, count(*) AS n_variants,
       CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM v GROUP BY id HAVING sum(n) > 1
