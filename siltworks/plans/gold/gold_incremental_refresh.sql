SELECT sales_order_id, sales_order_detail_id, customer_id, status, total_due, product_id, order_qty,
       line_total,
       max(greatest(head.batch_ts, line.batch_ts)) OVER (PARTITION BY sales_order_id)
           >= TIMESTAMP '2024-06-24' AS refreshed
FROM current_orders head
LEFT JOIN current_lines line USING (sales_order_id)
