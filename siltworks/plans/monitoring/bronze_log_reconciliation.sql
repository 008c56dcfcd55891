WITH logged AS (
    SELECT schema_key AS schema_name,
           if(table_key <> '', table_key, regexp_replace(file_key, '\.csv$', '')) AS source_name,
           job_start_date::DATE AS load_day, count(*) AS loads, sum(data_written) AS written
    FROM table_reports
    WHERE succeeded AND job_start_date IS NOT NULL
    GROUP BY 1, 2, 3
), listed AS (
    SELECT lower(rtrim(schema_name, ' ')) AS schema_name, lower(rtrim(table_name, ' ')) AS source_name,
           folder_date AS load_day, count(*) AS files, sum(file_size) AS size
    FROM bronze_entries
    WHERE ends_with(file_name, '.parquet') AND file_name <> '.parquet'
    GROUP BY 1, 2, 3
)
SELECT schema_name, source_name, load_day,
       coalesce(loads, 0) AS load_count, coalesce(written, 0)::BIGINT AS logged_bytes,
       coalesce(files, 0) AS file_count, coalesce(size, 0)::BIGINT AS stored_bytes,
       CASE WHEN file_count < load_count THEN 'files_missing'
            WHEN file_count > load_count THEN 'files_unlogged' ELSE 'size_differs' END AS problem
FROM logged FULL JOIN listed USING (schema_name, source_name, load_day)
WHERE load_count <> file_count OR logged_bytes <> stored_bytes
