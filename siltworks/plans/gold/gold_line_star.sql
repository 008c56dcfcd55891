SELECT sales_order_id, sales_order_detail_id, order_date::DATE AS order_day,
       if(customer_id IN (SELECT customer_id FROM bronze_customer), customer_id, -1) AS customer_key,
       if(product_id IN (SELECT product_id FROM bronze_product), product_id, -1) AS product_key,
       if(ship_to_address_id IN (SELECT address_id FROM bronze_address), ship_to_address_id, -1)
           AS ship_to_key,
       order_qty, line_total,
       total_due::DOUBLE * line_total::DOUBLE
           / nullif(sum(line_total) OVER (PARTITION BY sales_order_id), 0)::DOUBLE AS sales_amount
FROM current_lines
JOIN current_orders USING (sales_order_id)
