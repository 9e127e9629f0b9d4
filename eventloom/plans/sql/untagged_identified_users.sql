-- Identified users with web visits but no tagged web visit.
-- A visit is tagged when its page_search mentions a tag assignment and has a
-- piece whose key is utm_ + word characters, or when its metadata has a
-- member whose name starts with 'utm' and whose value is not null.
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
)
SELECT user_id, count(*) AS n_web, min(created_at) AS first_visit_at
FROM flagged GROUP BY user_id HAVING NOT bool_or(tagged)
