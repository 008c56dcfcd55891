WITH planned AS (
    SELECT table_name, mark,
           lower(table_name) NOT IN (
               SELECT table_key FROM table_reports
               WHERE succeeded AND file_key = '' AND job_end_date >= TIMESTAMP '2024-06-30') AS due
    FROM database_sources LEFT JOIN retail_watermarks USING (table_name)
)
SELECT planned.table_name,
       CASE WHEN NOT due THEN 'Skipped' WHEN mark IS NULL THEN 'Full Load'
            ELSE 'Incremental Load' END AS load_action,
       mark AS old_watermark, count(row_key) AS rows_extracted,
       greatest(mark, max(modified_date)) AS new_watermark
FROM planned
LEFT JOIN source_rows taken
    ON taken.table_name = planned.table_name AND due AND (mark IS NULL OR modified_date > mark)
GROUP BY planned.table_name, mark, due
