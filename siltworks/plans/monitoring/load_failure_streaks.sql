WITH walked AS (
    SELECT *, count(*) FILTER (succeeded) OVER in_order AS stretch,
           lead(succeeded) OVER in_order AS next_succeeded,
           lead(job_end_date) OVER in_order AS next_end
    FROM table_reports
    WINDOW in_order AS (PARTITION BY schema_key, table_key, file_key ORDER BY report_id)
)
SELECT schema_key AS schema_name, table_key AS table_name, file_key AS file_name,
       min(report_id) AS first_report_id, max(report_id) AS last_report_id, count(*) AS failures,
       coalesce(bool_or(next_succeeded), false) AS recovered,
       max(next_end) FILTER (next_succeeded) AS recovered_at
FROM walked
WHERE NOT succeeded
GROUP BY schema_key, table_key, file_key, stretch
HAVING count(*) >= 2
