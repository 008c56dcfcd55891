WITH named AS (
    SELECT file_path, file_size, string_split(file_path, '/') AS part,
           try_cast(part[4] || '-' || part[5] || '-' || part[6] AS DATE) AS folder_date,
           replace(replace(part[7], part[3] || '_', ''), '.parquet', '') AS stamp,
           try_strptime(stamp, '%Y-%m-%d_%H-%M-%S') AS stamped
    FROM lake_files
    WHERE regexp_full_match(file_path, 'bronze/[^/]+/[^/]+/\d{4}/\d\d/\d\d/[^/]+')
)
SELECT file_path, part[2] AS schema_name, part[3] AS table_name, folder_date, part[7] AS file_name,
       if(strftime(stamped, '%Y-%m-%d_%H-%M-%S') = stamp AND year(stamped) >= 1, stamped, NULL)
           AS batch_ts,
       file_size
FROM named
WHERE year(folder_date) >= 1
