-- Top-level metadata keys of stored events with row and day counts and clash flags.
WITH k AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, unnest(list_distinct(json_keys(metadata))) AS key
  FROM event_store
  WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT'
), per_key AS (
  SELECT key, count(*) AS n_rows, count(DISTINCT day) AS n_days FROM k GROUP BY key
)
SELECT key, n_rows, n_days,
       (SELECT count(*) FROM per_key p2 WHERE lower(p2.key) = lower(p.key)) > 1 AS case_clash,
       lower(key) IN ('id', 'created_at', 'ip_address', 'device_id', 'user_id', 'uuid', 'event_type',
                      'device_type', 'platform', 'event_properties', 'user_email', 'metadata') AS column_clash
FROM per_key p
