WITH runs AS (
    SELECT * FROM reports WHERE report_kind = 'run'
), moved AS (
    SELECT load.* REPLACE (run.pipeline_status AS pipeline_status), run.report_id AS moved_at
    FROM table_reports load
    JOIN runs run ON run.pipeline_group_id = load.pipeline_group_id AND run.report_id > load.report_id
    QUALIFY row_number() OVER (PARTITION BY load.report_id ORDER BY run.report_id) = 1
), decided AS (
    SELECT *, if(file_key = '', rtrim(coalesce(watermark_value, ''), ' ') = '',
                 min(moved_at) OVER (PARTITION BY file_key) > report_id) AS is_full
    FROM moved
)
SELECT report_id, adf_name, pipeline_name, pipeline_group_id, pipeline_run_id, pipeline_trigger_type,
       job_start_date, source_type, db_name, schema_name, table_name, file_name,
       if(is_full, 'Full Load', 'Incremental Load') AS acquisition_strategy,
       if(is_full, 'Truncate & Load', 'PK-Based Upsert') AS merge_strategy,
       data_read, data_written, files_read, files_written, table_load_status, job_end_date,
       job_duration, pipeline_status
FROM decided
UNION ALL BY NAME
SELECT report_id, adf_name, COLUMNS('^(pipeline|job)_.*') FROM runs
