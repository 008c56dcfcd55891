-- Each report once, with its names in the form in which they are compared.
SELECT DISTINCT *,
       lower(rtrim(coalesce(schema_name, ''), ' ')) AS schema_key,
       lower(rtrim(coalesce(table_name, ''), ' ')) AS table_key,
       lower(rtrim(coalesce(file_name, ''), ' ')) AS file_key,
       coalesce(lower(rtrim(table_load_status, ' ')) = 'succeeded', false) AS succeeded,
       date_diff('second', date_trunc('second', job_start_date),
                 date_trunc('second', job_end_date)) AS job_duration
FROM run_reports
