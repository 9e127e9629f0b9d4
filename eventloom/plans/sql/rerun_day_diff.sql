-- Per id: how reloading 2025-04-20 changes the stored rows.
WITH old AS (
  SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
         event_properties, user_email, metadata
  FROM event_store
  WHERE created_at >= TIMESTAMPTZ '2025-04-20 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-21 00:00:00+00'
), new AS (
  SELECT id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
         event_properties, user_email, metadata
  FROM (SELECT * FROM app_staged UNION ALL BY NAME SELECT * FROM web_staged)
  WHERE day = DATE '2025-04-20'
), counts AS (
  SELECT id, sum(n_old) AS n_old, sum(n_new) AS n_new FROM (
    SELECT id, 1 AS n_old, 0 AS n_new FROM old UNION ALL SELECT id, 0, 1 FROM new
  ) GROUP BY id
), only_one_side AS (
  SELECT DISTINCT id FROM ((SELECT * FROM old EXCEPT SELECT * FROM new) UNION ALL (SELECT * FROM new EXCEPT SELECT * FROM old))
)
SELECT c.id,
       CASE WHEN c.n_old = 0 THEN 'added' WHEN c.n_new = 0 THEN 'removed'
            WHEN o.id IS NOT NULL THEN 'changed' ELSE 'same' END AS status,
       CAST(c.n_old AS BIGINT) AS n_old, CAST(c.n_new AS BIGINT) AS n_new
FROM counts c LEFT JOIN only_one_side o ON o.id = c.id
