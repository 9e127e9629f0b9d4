-- Sequence table after loading 2025-04-20: previous/next links over the reloaded event table.
WITH loaded AS (
  SELECT id, user_id, created_at FROM event_store
  WHERE NOT (created_at >= TIMESTAMPTZ '2025-04-20 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-21 00:00:00+00')
  UNION ALL
  SELECT id, user_id, created_at FROM (SELECT * FROM app_staged UNION ALL BY NAME SELECT * FROM web_staged)
  WHERE day = DATE '2025-04-20'
)
SELECT id, user_id,
       lag(id) OVER w AS previous_id,
       lead(id) OVER w AS next_id
FROM loaded
WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
