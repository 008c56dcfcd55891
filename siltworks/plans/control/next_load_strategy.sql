WITH decided AS (
    SELECT *, if(file_key = '', rtrim(coalesce(watermark_value, ''), ' ') = '',
                 file_key NOT IN (SELECT file_key FROM table_reports)) AS is_full
    FROM registry
)
SELECT db_name, schema_name, table_name, file_name,
       if(is_full, 'Full Load', 'Incremental Load') AS acquisition_strategy,
       if(is_full, 'Truncate & Load', 'PK-Based Upsert') AS merge_strategy
FROM decided
