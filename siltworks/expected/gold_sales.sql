SELECT head.*, sod_sales_order_detail_id, sod_order_qty, sod_product_id, sod_unit_price,
       sod_unit_price_discount, sod_line_total
FROM silver_orders head
LEFT JOIN silver_lines ON sod_sales_order_id = soh_sales_order_id
