-- Records created inside their requested UTC day, midnight included.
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
, p AS (
  SELECT source_table, request_day, record_id,
         CASE WHEN regexp_full_match(list_filter(kv, lambda x: x.k = 'created_at')[-1].v,
                                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(list_filter(kv, lambda x: x.k = 'created_at')[-1].v AS TIMESTAMPTZ) END AS created_at
  FROM f
)
SELECT source_table, request_day, record_id, created_at FROM p
WHERE created_at >= timezone('UTC', CAST(request_day AS TIMESTAMP))
  AND created_at < timezone('UTC', CAST(request_day + INTERVAL 1 DAY AS TIMESTAMP))
