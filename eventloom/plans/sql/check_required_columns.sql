-- Expected source columns that some records of a source table and day lack.
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table, request_day, page_no, request_offset ORDER BY page_id) AS rn
    FROM api_pages
  ) WHERE rn = 1
), recs AS (
  SELECT source_table, request_day, unnest(json_extract(body, '$.records[*]')) AS r FROM pages
), f AS (
  SELECT source_table, request_day, json_extract_string(r, '$.id') AS record_id,
         list_transform(json_keys(json_extract(r, '$.fields')),
                        lambda k: {'k': lower(k), 'v': json_extract_string(json_extract(r, '$.fields'), '$."' || k || '"')}) AS kv
  FROM recs
)
, batch AS (
  SELECT source_table, request_day, count(*) AS n FROM f GROUP BY 1, 2
), carried AS (
  SELECT source_table, request_day, k AS column_name, count(*) AS c
  FROM (SELECT source_table, request_day, unnest(list_distinct(list_transform(kv, lambda x: x.k))) AS k FROM f)
  GROUP BY 1, 2, 3
), expected AS (
  SELECT DISTINCT source_table, column_name, not_null FROM source_columns
)
SELECT b.source_table, b.request_day, e.column_name, CAST(b.n - coalesce(c.c, 0) AS BIGINT) AS n_missing,
       c.c IS NULL AS absent, c.c IS NULL AND e.not_null AS failed
FROM batch b JOIN expected e ON e.source_table = b.source_table
LEFT JOIN carried c ON c.source_table = b.source_table AND c.request_day = b.request_day AND c.column_name = e.column_name
WHERE b.n - coalesce(c.c, 0) > 0
