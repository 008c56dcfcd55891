SELECT table_key AS table_name, file_key AS file_name, max(job_end_date) AS last_success,
       count(*) AS successful_loads
FROM table_reports
WHERE succeeded
GROUP BY table_key, file_key
