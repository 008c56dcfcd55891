SELECT column_name, min(text::DOUBLE) AS min_value, max(text::DOUBLE) AS max_value,
       count(DISTINCT text) AS distinct_count, row_count - count(text) AS null_count,
       stddev_samp(text::DOUBLE) AS std_dev, favg(text::DOUBLE) AS mean_value,
       fsum(text::DOUBLE) AS sum_value
FROM source_cells
WHERE table_name = 'bronze_order_detail' AND data_type <> 'TIMESTAMP'
GROUP BY column_name, row_count
