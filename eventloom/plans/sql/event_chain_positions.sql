-- Place of each identified event in its user's chain.
SELECT id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS position,
       count(*) OVER (PARTITION BY user_id) AS chain_length
FROM event_store
WHERE user_id IS NOT NULL
