-- Quality report per source and batch day of the staged app and web batches.
WITH staged AS (
  SELECT 'app_events' AS source, * FROM app_staged
  UNION ALL BY NAME
  SELECT 'web_events' AS source, * FROM web_staged
), pairs AS (
  SELECT s.source, d.day
  FROM (SELECT 'app_events' AS source UNION ALL SELECT 'web_events') s, (SELECT DISTINCT day FROM staged) d
), counts AS (
  SELECT source, day, count(*) AS n_rows,
         count(id) AS id, count(created_at) AS created_at, count(ip_address) AS ip_address, count(device_id) AS device_id,
         count(user_id) AS user_id, count(uuid) AS uuid, count(event_type) AS event_type, count(device_type) AS device_type,
         count(platform) AS platform, count(event_properties) AS event_properties, count(user_email) AS user_email,
         count(metadata) AS metadata
  FROM staged GROUP BY 1, 2
), batches AS (
  SELECT p.source, p.day, coalesce(c.n_rows, 0) AS n_rows, c.* EXCLUDE (source, day, n_rows)
  FROM pairs p LEFT JOIN counts c ON c.source = p.source AND c.day = p.day
), long AS (
  UNPIVOT batches ON id, created_at, ip_address, device_id, user_id, uuid, event_type, device_type, platform,
                     event_properties, user_email, metadata
  INTO NAME column_name VALUE n_non_null
), expected AS (
  SELECT DISTINCT lower(regexp_replace(source_table, '[^A-Za-z0-9]', '_', 'g')) AS source, column_name, not_null
  FROM source_columns
), per_col AS (
  SELECT b.source, b.day, e.column_name, e.not_null, b.n_rows, coalesce(l.n_non_null, 0) AS n_non_null
  FROM (SELECT DISTINCT source, day, n_rows FROM batches) b
  JOIN expected e ON e.source = b.source
  LEFT JOIN long l ON l.source = b.source AND l.day = b.day AND l.column_name = e.column_name
), repeated AS (
  SELECT source, day, count(*) AS n
  FROM (SELECT source, day, id FROM staged WHERE id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
  GROUP BY 1, 2
)
SELECT source, day, 'rows' AS "check", CAST(NULL AS VARCHAR) AS column_name, CAST(n_rows AS BIGINT) AS value, n_rows = 0 AS failed
FROM (SELECT DISTINCT source, day, n_rows FROM batches)
UNION ALL
SELECT source, day, 'absent_column', column_name, CAST(0 AS BIGINT), not_null FROM per_col WHERE n_non_null = 0
UNION ALL
SELECT source, day, 'null_values', column_name, CAST(n_rows - n_non_null AS BIGINT), true
FROM per_col WHERE not_null AND n_rows - n_non_null > 0
UNION ALL
SELECT source, day, 'repeated_id', 'id', CAST(n AS BIGINT), false FROM repeated
