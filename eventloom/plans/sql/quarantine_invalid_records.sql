-- Load rules broken by raw records, one row per record occurrence and reason.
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
, v AS (
  SELECT source_table, request_day, record_id,
         list_filter(kv, lambda x: x.k = 'metadata')[-1].v AS metadata,
         list_filter(kv, lambda x: x.k = 'event_properties')[-1].v AS event_properties,
         list_filter(kv, lambda x: x.k = 'created_at')[-1].v AS created_text,
         list_filter(kv, lambda x: x.k = 'id')[-1].v AS id,
         list_filter(kv, lambda x: x.k = 'ip_address')[-1].v AS ip_address,
         list_filter(kv, lambda x: x.k = 'device_id')[-1].v AS device_id,
         list_filter(kv, lambda x: x.k = 'uuid')[-1].v AS uuid,
         list_filter(kv, lambda x: x.k = 'event_type')[-1].v AS event_type
  FROM f
), t AS (
  SELECT *, CASE WHEN regexp_full_match(created_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                 THEN TRY_CAST(created_text AS TIMESTAMPTZ) END AS created_at
  FROM v
), r AS (
  SELECT source_table, request_day, record_id, unnest([
    CASE WHEN (metadata IS NOT NULL AND NOT json_valid(metadata))
           OR (event_properties IS NOT NULL AND NOT json_valid(event_properties)) THEN 'bad_json' END,
    CASE WHEN created_at IS NULL THEN 'bad_time' END,
    CASE WHEN created_at IS NOT NULL
          AND NOT (created_at >= timezone('UTC', CAST(request_day AS TIMESTAMP))
                   AND created_at < timezone('UTC', CAST(request_day + INTERVAL 1 DAY AS TIMESTAMP))) THEN 'outside_day' END,
    CASE WHEN id IS NULL OR ip_address IS NULL OR device_id IS NULL OR uuid IS NULL
           OR (source_table = 'App events' AND event_type IS NULL) THEN 'missing_required' END
  ]) AS reason
  FROM t
)
SELECT source_table, request_day, record_id, reason FROM r WHERE reason IS NOT NULL
