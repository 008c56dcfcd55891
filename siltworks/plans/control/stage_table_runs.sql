WITH decided AS (
    SELECT *, file_key <> '' OR rtrim(coalesce(watermark_value, ''), ' ') = '' AS is_full
    FROM table_reports
)
SELECT report_id, adf_name, pipeline_name, pipeline_group_id, pipeline_run_id, pipeline_trigger_type,
       job_start_date, source_type, db_name, schema_name, table_name, file_name,
       if(is_full, 'Full Load', 'Incremental Load') AS acquisition_strategy,
       if(is_full, 'Truncate & Load', 'PK-Based Upsert') AS merge_strategy,
       data_read, data_written, files_read, files_written, table_load_status, job_end_date,
       job_duration, NULL::VARCHAR AS pipeline_status
FROM decided
