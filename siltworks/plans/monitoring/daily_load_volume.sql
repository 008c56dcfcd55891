WITH grouped AS (
    SELECT job_start_date::DATE AS load_day,
           lower(rtrim(coalesce(source_type, ''), ' ')) AS source_type,
           count(*) AS load_count, count(*) FILTER (NOT succeeded) AS failed_loads,
           coalesce(sum(data_read), 0)::BIGINT AS data_read,
           coalesce(sum(data_written), 0)::BIGINT AS data_written,
           list(job_duration ORDER BY job_duration) FILTER (job_duration >= 0) AS durations
    FROM table_reports
    WHERE job_start_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (durations),
       durations[(len(durations) + 1) // 2] AS median_seconds,
       durations[(95 * len(durations) + 99) // 100] AS p95_seconds
FROM grouped
