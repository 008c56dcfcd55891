WITH newest AS (
    SELECT table_name, max(batch_ts) AS newest_ts
    FROM source_versions
    WHERE batch_ts::DATE = DATE '2024-06-30'
    GROUP BY table_name
), per_key AS (
    SELECT table_name, row_key,
           bool_or(batch_ts < TIMESTAMP '2024-06-30') AS known,
           coalesce(bool_or(batch_ts = newest_ts), false) AS delivered
    FROM source_versions LEFT JOIN newest USING (table_name)
    GROUP BY table_name, row_key
)
SELECT table_name, if(newest_ts IS NULL, 'skipped', 'loaded') AS load_status, newest_ts AS batch_ts,
       count(*) FILTER (delivered AND NOT known) AS inserted,
       count(*) FILTER (delivered AND known) AS updated,
       count(*) FILTER (delivered OR known) AS silver_rows
FROM database_sources
LEFT JOIN newest USING (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name, newest_ts
