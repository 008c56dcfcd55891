SELECT table_name, column_name, row_count, row_count - count(text) AS nulls_before,
       if(data_type IN ('TINYINT', 'BOOLEAN'), nulls_before, 0) AS nulls_after,
       count(*) FILTER (CASE WHEN data_type = 'VARCHAR' THEN text = 'NA'
                             WHEN data_type = 'TIMESTAMP' THEN text = '1900-01-01 00:00:00'
                             WHEN data_type <> 'TINYINT' THEN regexp_full_match(text, '-1(\.0+)?') END)
           AS default_clashes
FROM source_cells
WHERE column_name <> 'batch_ts'
GROUP BY table_name, column_name, data_type, row_count
