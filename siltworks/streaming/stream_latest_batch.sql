SELECT schema_name, table_name, last(file_path ORDER BY batch_ts, file_path) AS file_path,
       max(batch_ts) AS batch_ts, count(*) AS batch_files, sum(file_size)::BIGINT AS stored_bytes
FROM bronze_entries
WHERE batch_ts IS NOT NULL
GROUP BY schema_name, table_name
