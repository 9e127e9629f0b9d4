-- Each user's earliest stored attribution row.
SELECT user_id, visited_at, utm_campaign, utm_content, utm_device, utm_medium, utm_source, utm_term
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY visited_at,
           utm_campaign NULLS FIRST, utm_content NULLS FIRST, utm_device NULLS FIRST,
           utm_medium NULLS FIRST, utm_source NULLS FIRST, utm_term NULLS FIRST) AS rn
  FROM attribution_store WHERE user_id IS NOT NULL
) WHERE rn = 1
