-- Users whose stored attribution is missing or later than their first tagged web visit.
WITH web AS (
  SELECT user_id, created_at,
         CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata END AS m
  FROM event_store
  WHERE device_type IS NULL AND platform IS NULL AND event_properties IS NULL AND user_id IS NOT NULL
), ps AS (
  SELECT *, json_extract_string(m, '$.page_search') AS page_search FROM web
), flagged AS (
  SELECT user_id, created_at,
         coalesce(
           (regexp_matches(page_search, '(^|[^\p{L}\p{N}_])utm_[\p{L}\p{N}_]+=')
            AND list_bool_or(list_transform(
                  string_split(regexp_replace(regexp_replace(page_search, '^\?', ''), '&([\p{L}\p{N}_]+=)', chr(1) || '\1', 'g'), chr(1)),
                  lambda p: regexp_full_match(split_part(p, '=', 1), 'utm_[\p{L}\p{N}_]+'))))
           OR list_bool_or(list_transform(json_keys(m), lambda k: starts_with(k, 'utm') AND json_type(m, '$."' || k || '"') <> 'NULL')),
           false) AS tagged
  FROM ps
), f AS (
  SELECT user_id, min(created_at) AS event_at FROM flagged WHERE tagged GROUP BY user_id
), s AS (
  SELECT user_id, min(visited_at) AS stored_at FROM attribution_store GROUP BY user_id
)
SELECT f.user_id, f.event_at, s.stored_at,
       CASE WHEN s.stored_at IS NULL THEN 'missing' ELSE 'later' END AS status
FROM f LEFT JOIN s ON s.user_id = f.user_id
WHERE s.stored_at IS NULL OR s.stored_at > f.event_at
