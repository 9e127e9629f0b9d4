-- Record occurrences per source table and requested day (pages counted once).
WITH pages AS (
  SELECT DISTINCT ON (source_table, request_day, page_no, request_offset)
         source_table, request_day, json_array_length(json_extract(body, '$.records')) AS n
  FROM api_pages
  ORDER BY source_table, request_day, page_no, request_offset, page_id
), pairs AS (
  SELECT s.source_table, d.request_day
  FROM (SELECT 'App events' AS source_table UNION SELECT 'Web events' UNION SELECT DISTINCT source_table FROM api_pages) s,
       (SELECT DISTINCT request_day FROM api_pages) d
), counts AS (
  SELECT source_table, request_day, sum(coalesce(n, 0)) AS n FROM pages GROUP BY 1, 2
)
SELECT p.source_table, p.request_day, CAST(coalesce(c.n, 0) AS BIGINT) AS n_records, coalesce(c.n, 0) = 0 AS empty
FROM pairs p LEFT JOIN counts c ON c.source_table = p.source_table AND c.request_day = p.request_day
