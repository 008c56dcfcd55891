SELECT product_id AS p_product_id,
       coalesce(COLUMNS(['name', 'product_number', 'color']), 'NA') AS "p_\0",
       coalesce(COLUMNS(['standard_cost', 'list_price']), -1) AS "p_\0",
       coalesce(size, 'NA') AS p_size,
       coalesce(weight, -1)::DECIMAL(8, 2) AS p_weight,
       coalesce(COLUMNS(['product_category_id', 'product_model_id']), -1) AS "p_\0",
       coalesce(COLUMNS(['sell_start_date', 'sell_end_date', 'discontinued_date', 'modified_date']),
                TIMESTAMP '1900-01-01') AS "p_\0",
       'etl' AS created_by, first_ts AS created_date,
       'etl' AS last_updated_by, batch_ts AS last_updated_date
FROM current_products
