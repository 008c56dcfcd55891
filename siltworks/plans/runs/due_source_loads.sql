-- What due_sources_run returns, apart from the sizes of files.
WITH due AS (
    SELECT table_name, max(db_name) AS db_name, max(mark) AS mark
    FROM database_sources
    JOIN registry USING (table_name)
    LEFT JOIN valid_watermarks ON text = watermark_value
    WHERE schema_name = 'Retail' AND type_key = 'sql'
      AND lower(table_name) NOT IN (
          SELECT table_key FROM table_reports
          WHERE succeeded AND file_key = '' AND job_end_date >= TIMESTAMP '2024-06-30')
    GROUP BY table_name
), per_key AS (
    SELECT table_name, mark IS NULL OR arg_max_null(modified_date, batch_ts) > mark AS taken,
           arg_max_null(modified_date, batch_ts) AS changed,
           min(batch_ts) < TIMESTAMP '2024-06-30' AS known
    FROM source_versions JOIN due USING (table_name)
    GROUP BY table_name, row_key, mark
)
SELECT table_name, db_name,
       if(mark IS NULL, 'Full Load', 'Incremental Load') AS acquisition_strategy,
       if(mark IS NULL, 'Truncate & Load', 'PK-Based Upsert') AS merge_strategy,
       count(*) FILTER (taken) AS rows_extracted, count(*) FILTER (taken OR known) AS silver_rows,
       greatest(mark, max(changed) FILTER (taken)) AS new_watermark,
       'Succeeded' AS table_load_status, 'Succeeded' AS pipeline_status
FROM due LEFT JOIN per_key USING (table_name)
GROUP BY table_name, db_name, mark
