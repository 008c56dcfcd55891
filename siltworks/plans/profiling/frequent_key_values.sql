WITH cells(column_name, key_value) AS (
    SELECT 'bronze_order_detail.product_id', product_id FROM bronze_order_detail
    UNION ALL SELECT 'bronze_order_header.customer_id', customer_id FROM bronze_order_header
    UNION ALL
    SELECT 'bronze_order_header.ship_to_address_id', ship_to_address_id FROM bronze_order_header
)
SELECT column_name, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS value_count
FROM cells
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY 100 * estimated_rows >= value_count
