-- Repeated key values of the event, attribution and metrics tables.
SELECT 'event' AS table_name, id AS key_value, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM event_store e2 WHERE e2.id = e.id)) AS n_distinct_rows
FROM event_store e WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'attribution', user_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM attribution_store a2 WHERE a2.user_id = a.user_id))
FROM attribution_store a WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'event_metrics', strftime(date, '%Y-%m-%d'), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM metrics_store m2 WHERE m2.date = m.date))
FROM metrics_store m WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
