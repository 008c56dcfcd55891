SELECT table_name, max(mark) AS mark
FROM source_registry JOIN valid_watermarks ON text = watermark_value
WHERE schema_name = 'Retail'
GROUP BY table_name
