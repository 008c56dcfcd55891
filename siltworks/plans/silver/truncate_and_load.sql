SELECT * REPLACE ('reload' AS created_by, TIMESTAMP '2024-07-01 02:00:00' AS created_date,
                  'reload' AS last_updated_by, TIMESTAMP '2024-07-01 02:00:00' AS last_updated_date)
FROM silver_products
WHERE p_product_id IN (SELECT product_id FROM current_products WHERE discontinued_date IS NULL)
