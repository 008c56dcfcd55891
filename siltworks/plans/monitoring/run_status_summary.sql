WITH own AS (
    SELECT *, report_kind = 'table' AS is_load,
           report_id = max(report_id) OVER (
               PARTITION BY pipeline_group_id, report_kind, schema_key, table_key, file_key) AS is_last
    FROM reports
    WHERE pipeline_group_id IS NOT NULL AND report_kind IN ('table', 'run')
), closers AS (
    SELECT * FROM own WHERE NOT is_load
    QUALIFY row_number() OVER (PARTITION BY pipeline_group_id ORDER BY report_id DESC) = 1
)
SELECT pipeline_group_id, closers.report_id IS NOT NULL AS closed, closers.adf_name,
       closers.pipeline_name, closers.pipeline_status,
       min(own.job_start_date) AS started_at, max(own.job_end_date) AS ended_at,
       count(*) FILTER (own.is_load) AS attempts,
       count(*) FILTER (own.is_load AND own.is_last) AS sources,
       count(*) FILTER (own.is_load AND own.is_last AND NOT own.succeeded) AS failed_sources,
       coalesce(sum(own.data_written) FILTER (own.is_load), 0)::BIGINT AS data_written
FROM own LEFT JOIN closers USING (pipeline_group_id)
GROUP BY ALL
