WITH proposed AS (
    SELECT schema_key, table_key, file_key, max(mark) AS best
    FROM table_reports JOIN valid_watermarks ON text = new_watermark_value
    WHERE succeeded
    GROUP BY ALL
)
SELECT db_name, schema_name, table_name, file_name, mark AS old_watermark,
       greatest(mark, best) AS new_watermark,
       new_watermark IS NOT NULL AND (mark IS NULL OR mark < new_watermark) AS advanced
FROM registry
LEFT JOIN valid_watermarks ON text = watermark_value
LEFT JOIN proposed USING (schema_key, table_key, file_key)
