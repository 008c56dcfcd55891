SELECT adf_name, date_trunc('hour', job_end_date) AS hour_start, count(*) AS load_count,
       count(*) FILTER (NOT succeeded) AS failed_loads,
       coalesce(sum(data_written), 0)::BIGINT AS data_written,
       failed_loads >= 3 AND failed_loads >= load_count / 4 AS alert
FROM table_reports
WHERE job_end_date IS NOT NULL
GROUP BY adf_name, hour_start
