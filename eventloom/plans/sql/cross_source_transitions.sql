-- Consecutive (kind, next kind) pairs along user chains.
WITH k AS (
  SELECT user_id,
         CASE WHEN device_type IS NOT NULL OR platform IS NOT NULL OR event_properties IS NOT NULL THEN 'app' ELSE 'web' END AS kind,
         created_at, id
  FROM event_store WHERE user_id IS NOT NULL
), p AS (
  SELECT user_id, kind AS from_kind, lead(kind) OVER (PARTITION BY user_id ORDER BY created_at, id) AS to_kind
  FROM k
)
SELECT from_kind, to_kind, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM p WHERE to_kind IS NOT NULL GROUP BY 1, 2
