WITH loads AS (
    SELECT * FROM table_reports WHERE adf_name IS NOT NULL AND job_end_date > job_start_date
), at_start AS (
    SELECT own.report_id, own.adf_name, own.job_start_date AS started, count(*) AS running
    FROM loads own
    JOIN loads other ON other.adf_name = own.adf_name
     AND other.job_start_date <= own.job_start_date AND own.job_start_date < other.job_end_date
    GROUP BY ALL
)
SELECT adf_name, started::DATE AS load_day, count(*) AS loads_started, max(running) AS peak_loads,
       first(started ORDER BY running DESC, started) AS peak_at
FROM at_start
GROUP BY ALL
