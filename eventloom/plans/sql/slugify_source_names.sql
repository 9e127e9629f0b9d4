-- Storage name of each source table.
SELECT DISTINCT source_table, lower(regexp_replace(source_table, '[^A-Za-z0-9]', '_', 'g')) AS slug
FROM api_pages
