-- Every cell of the database tables as text, with the name and type of its column.
WITH cells AS (
    SELECT 'bronze_customer' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_customer
    UNION ALL BY NAME SELECT 'bronze_address' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_address
    UNION ALL BY NAME
    SELECT 'bronze_customer_address' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_customer_address
    UNION ALL BY NAME SELECT 'bronze_product' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_product
    UNION ALL BY NAME
    SELECT 'bronze_product_category' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_product_category
    UNION ALL BY NAME
    SELECT 'bronze_product_text' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_product_text
    UNION ALL BY NAME
    SELECT 'bronze_order_header' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_order_header
    UNION ALL BY NAME
    SELECT 'bronze_order_detail' AS table_name, COLUMNS(*)::VARCHAR FROM bronze_order_detail
), declared AS (
    SELECT table_name, column_name, data_type,
           (SELECT count(*) FROM cells WHERE cells.table_name = listed.table_name) AS row_count
    FROM duckdb_columns() listed
    WHERE table_name LIKE 'bronze%' AND table_name <> 'bronze_customer_feed'
)
SELECT *
FROM declared
LEFT JOIN (UNPIVOT cells ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text)
    USING (table_name, column_name)
