SELECT schema_name, table_name, folder_date, file_path, batch_ts, file_size,
       count(*) OVER (PARTITION BY schema_name, table_name, folder_date) AS batch_files
FROM bronze_entries
WHERE batch_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY schema_name, table_name, folder_date ORDER BY batch_ts DESC, file_path DESC) = 1
