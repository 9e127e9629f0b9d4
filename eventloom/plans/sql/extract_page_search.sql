-- The page_search member of each staged web event's metadata object (string values only).
SELECT id, day,
       CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                 AND json_type(metadata, '$.page_search') = 'VARCHAR'
            THEN json_extract_string(metadata, '$.page_search') END AS page_search,
       coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                AND json_exists(metadata, '$.page_search'), false) AS has_key
FROM web_staged
