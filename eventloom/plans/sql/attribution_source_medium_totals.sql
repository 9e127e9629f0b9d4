-- Stored attributions per source and medium.
SELECT utm_source, utm_medium, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(visited_at) AS first_at, max(visited_at) AS last_at
FROM attribution_store GROUP BY 1, 2
