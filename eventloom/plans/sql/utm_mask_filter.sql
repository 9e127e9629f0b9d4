-- Staged web events whose page_search mentions a campaign tag assignment.
WITH w AS (
  SELECT id, day, CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.page_search') END AS page_search
  FROM web_staged
)
SELECT id, day, page_search FROM w
WHERE regexp_matches(page_search, '(^|[^\p{L}\p{N}_])utm_[\p{L}\p{N}_]+=')
