SELECT db_name, table_name, schema_name, file_name, source_type, watermark_column, watermark_value
FROM registry entry
WHERE type_key IN ('sql', 'file')
  AND coalesce((SELECT max(job_end_date) FROM table_reports report
                WHERE succeeded AND report.table_key = entry.table_key
                  AND report.file_key = entry.file_key) < TIMESTAMP '2024-06-30', true)
