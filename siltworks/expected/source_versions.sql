-- One row per database source, key and batch, with the row's key and content spelled out as text.
SELECT DISTINCT * FROM (
    SELECT 'Customer' AS table_name, customer_id::VARCHAR AS row_key, batch_ts, modified_date,
           struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR AS content
    FROM bronze_customer t
    UNION ALL
    SELECT 'Address', address_id::VARCHAR, batch_ts, modified_date,
           struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR
    FROM bronze_address t
    UNION ALL
    SELECT 'CustomerAddress', (customer_id, address_id)::VARCHAR, batch_ts, modified_date,
           struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR
    FROM bronze_customer_address t
    UNION ALL
    SELECT 'Product', product_id::VARCHAR, batch_ts, modified_date,
           struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR
    FROM bronze_product t
    UNION ALL
    SELECT 'ProductCategory', product_category_id::VARCHAR, batch_ts, modified_date,
           struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR
    FROM bronze_product_category t
    UNION ALL
    SELECT source_table, (product_model_id, product_description_id, culture)::VARCHAR, batch_ts,
           modified_date, struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR
    FROM bronze_product_text t
    WHERE source_table IN ('ProductModel', 'ProductDescription', 'ProductModelProductDescription')
    UNION ALL
    SELECT 'SalesOrderHeader', sales_order_id::VARCHAR, batch_ts, modified_date,
           struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR
    FROM bronze_order_header t
    UNION ALL
    SELECT 'SalesOrderDetail', (sales_order_id, sales_order_detail_id)::VARCHAR, batch_ts,
           modified_date, struct_update(t, modified_date := 0, batch_ts := 0)::VARCHAR
    FROM bronze_order_detail t
)
