-- Staged rows created outside their batch day.
WITH staged AS (
  SELECT 'app_events' AS source, day, created_at FROM app_staged
  UNION ALL SELECT 'web_events', day, created_at FROM web_staged
)
SELECT source, day, CAST(CAST(timezone('UTC', created_at) AS DATE) - day AS INTEGER) AS days_off, count(*) AS n_rows
FROM staged
WHERE CAST(timezone('UTC', created_at) AS DATE) <> day
GROUP BY 1, 2, 3
