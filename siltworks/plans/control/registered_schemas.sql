SELECT type_key AS source_type, min(rtrim(schema_name, ' ')) AS schema_name, count(*) AS registry_rows
FROM registry
WHERE type_key <> '' AND schema_key <> ''
GROUP BY type_key, schema_key
