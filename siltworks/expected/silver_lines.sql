SELECT sales_order_id AS sod_sales_order_id, sales_order_detail_id AS sod_sales_order_detail_id,
       coalesce(order_qty, -1)::SMALLINT AS sod_order_qty,
       coalesce(COLUMNS(['product_id', 'unit_price', 'unit_price_discount', 'line_total']), -1)
           AS "sod_\0",
       coalesce(modified_date, TIMESTAMP '1900-01-01') AS sod_modified_date,
       'etl' AS created_by, first_ts AS created_date,
       'etl' AS last_updated_by, batch_ts AS last_updated_date
FROM current_lines
