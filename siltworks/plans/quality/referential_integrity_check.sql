WITH bridge AS (
    SELECT * FROM current_texts WHERE source_table = 'ProductModelProductDescription'
), declared(reference_name, target) AS (VALUES
    ('SalesOrderDetail.sales_order_id', 'SalesOrderHeader'),
    ('SalesOrderDetail.product_id', 'Product'),
    ('SalesOrderHeader.customer_id', 'Customer'),
    ('SalesOrderHeader.ship_to_address_id', 'Address'),
    ('SalesOrderHeader.bill_to_address_id', 'Address'),
    ('CustomerAddress.customer_id', 'Customer'),
    ('CustomerAddress.address_id', 'Address'),
    ('Product.product_category_id', 'ProductCategory'),
    ('Product.product_model_id', 'ProductModel'),
    ('ProductModelProductDescription.product_model_id', 'ProductModel'),
    ('ProductModelProductDescription.product_description_id', 'ProductDescription')
), used(reference_name, id) AS (
    SELECT 'SalesOrderDetail.sales_order_id', sales_order_id FROM current_lines
    UNION ALL SELECT 'SalesOrderDetail.product_id', product_id FROM current_lines
    UNION ALL SELECT 'SalesOrderHeader.customer_id', customer_id FROM current_orders
    UNION ALL SELECT 'SalesOrderHeader.ship_to_address_id', ship_to_address_id FROM current_orders
    UNION ALL SELECT 'SalesOrderHeader.bill_to_address_id', bill_to_address_id FROM current_orders
    UNION ALL SELECT 'CustomerAddress.customer_id', customer_id FROM current_links
    UNION ALL SELECT 'CustomerAddress.address_id', address_id FROM current_links
    UNION ALL SELECT 'Product.product_category_id', product_category_id FROM current_products
    UNION ALL SELECT 'Product.product_model_id', product_model_id FROM current_products
    UNION ALL SELECT 'ProductModelProductDescription.product_model_id', product_model_id FROM bridge
    UNION ALL
    SELECT 'ProductModelProductDescription.product_description_id', product_description_id FROM bridge
), existing(target, id) AS (
    SELECT 'SalesOrderHeader', sales_order_id FROM current_orders
    UNION SELECT 'Product', product_id FROM current_products
    UNION SELECT 'Customer', customer_id FROM current_customers
    UNION SELECT 'Address', address_id FROM current_addresses
    UNION SELECT 'ProductCategory', product_category_id FROM current_categories
    UNION SELECT source_table, product_model_id FROM current_texts WHERE source_table = 'ProductModel'
    UNION SELECT source_table, product_description_id FROM current_texts
          WHERE source_table = 'ProductDescription'
)
SELECT declared.reference_name, count(used.reference_name) AS child_rows,
       child_rows - count(used.id) AS null_rows,
       count(used.id) FILTER (existing.id IS NULL) AS orphan_rows,
       count(DISTINCT used.id) FILTER (existing.id IS NULL) AS orphan_ids
FROM declared
LEFT JOIN used ON used.reference_name = declared.reference_name
LEFT JOIN existing ON existing.target = declared.target AND existing.id = used.id
GROUP BY declared.reference_name
