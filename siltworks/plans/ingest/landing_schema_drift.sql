WITH compared AS (
    SELECT *, lag(file_path) OVER arrival AS previous_path, lag(header) OVER arrival AS previous
    FROM landed_files
    WHERE is_direct AND lines[1] <> ''
    WINDOW arrival AS (PARTITION BY source_name ORDER BY modified_at, file_path)
)
SELECT file_path, source_name, previous_path,
       (SELECT coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '')
        FROM unnest(header) names(name) WHERE NOT list_contains(previous, name)) AS added_columns,
       (SELECT coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '')
        FROM unnest(previous) names(name) WHERE NOT list_contains(header, name)) AS removed_columns
FROM compared
WHERE header <> previous
