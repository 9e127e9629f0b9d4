-- Previous and next event of the same identified user.
SELECT id, user_id,
       lag(id) OVER w AS previous_id,
       lead(id) OVER w AS next_id
FROM event_store
WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
