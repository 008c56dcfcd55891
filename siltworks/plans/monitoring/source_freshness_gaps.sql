WITH ends AS (
    SELECT DISTINCT schema_key, table_key, file_key, date_trunc('second', job_end_date) AS ended
    FROM table_reports
    WHERE succeeded AND job_end_date <= TIMESTAMP '2024-07-01'
), gaps AS (
    SELECT *, date_diff('second', ended, lead(ended, 1, TIMESTAMP '2024-07-01') OVER (
                  PARTITION BY schema_key, table_key, file_key ORDER BY ended)) AS gap
    FROM ends
)
SELECT schema_key AS schema_name, table_key AS table_name, file_key AS file_name,
       max(gap) AS longest_gap_seconds, count(*) FILTER (gap > 86400) AS stale_spells,
       coalesce(sum(gap - 86400) FILTER (gap > 86400), 0)::BIGINT AS stale_seconds
FROM gaps
GROUP BY ALL
