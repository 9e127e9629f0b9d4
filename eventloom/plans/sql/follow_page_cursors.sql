-- Per source table and day: distinct pages, records, refetches and whether the cursor chain is complete.
WITH copies AS (
  SELECT source_table, request_day, page_no, request_offset, count(*) AS n_copies, arg_min(body, page_id) AS body
  FROM api_pages GROUP BY 1, 2, 3, 4
), p AS (
  SELECT *, json_array_length(json_extract(body, '$.records')) AS n_rec, json_extract_string(body, '$.offset') AS next_offset
  FROM copies
), linked AS (
  SELECT p.*, q.request_offset AS succ_offset, q.page_no IS NOT NULL AS has_succ
  FROM p LEFT JOIN p q ON q.source_table = p.source_table AND q.request_day = p.request_day AND q.page_no = p.page_no + 1
), g AS (
  SELECT source_table, request_day, count(*) AS join_rows, count(DISTINCT page_no) AS n_numbers,
         min(page_no) AS min_no, max(page_no) AS max_no,
         bool_and(CASE WHEN next_offset IS NULL THEN NOT has_succ ELSE coalesce(succ_offset = next_offset, false) END
                  AND (page_no <> 1 OR request_offset IS NULL)) AS links_ok
  FROM linked GROUP BY 1, 2
), c AS (
  SELECT source_table, request_day, count(*) AS n_pages, sum(coalesce(n_rec, 0)) AS n_records, sum(n_copies) - count(*) AS n_refetched
  FROM p GROUP BY 1, 2
)
SELECT c.source_table, c.request_day, c.n_pages, CAST(c.n_records AS BIGINT) AS n_records, CAST(c.n_refetched AS BIGINT) AS n_refetched,
       g.links_ok AND g.min_no = 1 AND g.max_no = c.n_pages AND g.n_numbers = c.n_pages AND g.join_rows = c.n_pages AS complete
FROM c JOIN g ON g.source_table = c.source_table AND g.request_day = c.request_day
