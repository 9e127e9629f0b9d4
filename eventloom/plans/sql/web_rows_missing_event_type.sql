-- Staged web rows per day and those without an event type.
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE event_type IS NULL) AS n_missing
FROM web_staged GROUP BY day
