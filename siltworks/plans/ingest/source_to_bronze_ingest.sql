SELECT table_name,
       if(mark IS NULL, 'Full Load', 'Incremental Load') AS acquisition_strategy,
       format('bronze/Retail/{0}/2024/07/01/{0}_2024-07-01_02-00-00.parquet', table_name) AS batch_path,
       count(row_key) FILTER (mark IS NULL OR modified_date > mark) AS row_count,
       max(modified_date) FILTER (mark IS NULL OR modified_date > mark) AS max_modified_date
FROM database_sources
LEFT JOIN retail_watermarks USING (table_name)
LEFT JOIN source_rows USING (table_name)
GROUP BY table_name, mark
