SELECT table_name, column_name, min(text::TIMESTAMP::DATE) AS min_day,
       max(text::TIMESTAMP::DATE) AS max_day, count(DISTINCT text::TIMESTAMP::DATE) AS distinct_days,
       row_count - count(text) AS null_count
FROM source_cells
WHERE data_type = 'TIMESTAMP'
GROUP BY table_name, column_name, row_count
