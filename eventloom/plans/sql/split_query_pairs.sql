-- Every key/raw value piece of staged web query strings.
WITH w AS (
  SELECT id, regexp_replace(json_extract_string(metadata, '$.page_search'), '^\?', '') AS rest
  FROM web_staged WHERE json_valid(metadata) AND json_extract_string(metadata, '$.page_search') IS NOT NULL
), p AS (
  SELECT id, string_split(regexp_replace(rest, '&([\p{L}\p{N}_]+=)', chr(1) || '\1', 'g'), chr(1)) AS pieces
  FROM w WHERE rest <> ''
), u AS (
  SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos FROM p
)
SELECT id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS key,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS value
FROM u
