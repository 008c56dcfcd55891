SELECT 'silver' AS lake_zone, table_name, count(row_key) AS row_count
FROM database_sources LEFT JOIN source_rows USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'gold', 'dim_customer_details', count(*) FROM gold_customers
UNION ALL SELECT 'gold', 'dim_product_details', count(*) FROM gold_products
UNION ALL SELECT 'gold', 'dim_sales_details', count(*) FROM gold_sales
UNION ALL
SELECT 'gold', 'dim_fact_table', count(*)
FROM gold_sales
JOIN gold_customers ON c_customer_id = soh_customer_id
JOIN gold_products ON p_product_id = sod_product_id
