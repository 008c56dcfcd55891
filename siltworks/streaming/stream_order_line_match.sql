SELECT line.sales_order_id, sales_order_detail_id, line.batch_ts, product_id, line_total,
       head.batch_ts AS header_batch_ts, customer_id, status
FROM bronze_order_detail line
LEFT JOIN bronze_order_header head ON head.sales_order_id = line.sales_order_id
 AND head.batch_ts BETWEEN line.batch_ts AND line.batch_ts + INTERVAL 72 HOUR
QUALIFY row_number() OVER (
    PARTITION BY line.sales_order_id, sales_order_detail_id, line.batch_ts ORDER BY head.batch_ts) = 1
