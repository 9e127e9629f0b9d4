-- Raw records projected onto the 12 event columns as delivered text.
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
SELECT source_table, request_day,
       list_filter(kv, lambda x: x.k = 'id')[-1].v AS id,
       list_filter(kv, lambda x: x.k = 'created_at')[-1].v AS created_at,
       list_filter(kv, lambda x: x.k = 'ip_address')[-1].v AS ip_address,
       list_filter(kv, lambda x: x.k = 'device_id')[-1].v AS device_id,
       list_filter(kv, lambda x: x.k = 'user_id')[-1].v AS user_id,
       list_filter(kv, lambda x: x.k = 'uuid')[-1].v AS uuid,
       list_filter(kv, lambda x: x.k = 'event_type')[-1].v AS event_type,
       list_filter(kv, lambda x: x.k = 'device_type')[-1].v AS device_type,
       list_filter(kv, lambda x: x.k = 'platform')[-1].v AS platform,
       list_filter(kv, lambda x: x.k = 'event_properties')[-1].v AS event_properties,
       list_filter(kv, lambda x: x.k = 'user_email')[-1].v AS user_email,
       list_filter(kv, lambda x: x.k = 'metadata')[-1].v AS metadata
FROM f
