-- The registry, with its names in the form in which they are compared.
SELECT *,
       lower(rtrim(coalesce(schema_name, ''), ' ')) AS schema_key,
       lower(rtrim(coalesce(table_name, ''), ' ')) AS table_key,
       lower(rtrim(coalesce(file_name, ''), ' ')) AS file_key,
       lower(rtrim(coalesce(source_type, ''), ' ')) AS type_key
FROM source_registry
