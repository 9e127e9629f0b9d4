-- Nulls in the declared not-null columns of the event table.
WITH e AS (
  SELECT *, (device_type IS NULL AND platform IS NULL AND event_properties IS NULL) AS web FROM event_store
), c AS (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_null, count(*) FILTER (WHERE id IS NULL AND web) AS n_null_web FROM e
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL), count(*) FILTER (WHERE created_at IS NULL AND web) FROM e
  UNION ALL SELECT 'ip_address', count(*) FILTER (WHERE ip_address IS NULL), count(*) FILTER (WHERE ip_address IS NULL AND web) FROM e
  UNION ALL SELECT 'device_id', count(*) FILTER (WHERE device_id IS NULL), count(*) FILTER (WHERE device_id IS NULL AND web) FROM e
  UNION ALL SELECT 'uuid', count(*) FILTER (WHERE uuid IS NULL), count(*) FILTER (WHERE uuid IS NULL AND web) FROM e
  UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL), count(*) FILTER (WHERE event_type IS NULL AND web) FROM e
)
SELECT column_name, n_null, n_null_web,
       CASE WHEN column_name = 'event_type' THEN n_null - n_null_web > 0 ELSE n_null > 0 END AS failed
FROM c
