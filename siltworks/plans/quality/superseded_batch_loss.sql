WITH loaded AS (
    SELECT * FROM bronze_order_detail
    WHERE batch_ts IN (SELECT max(batch_ts) FROM bronze_order_detail GROUP BY batch_ts::DATE)
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_id, sales_order_detail_id ORDER BY batch_ts DESC) = 1
)
SELECT sales_order_id, sales_order_detail_id,
       if(loaded.batch_ts IS NULL, 'missing', 'outdated') AS problem,
       needed.batch_ts AS needed_batch_ts, loaded.batch_ts AS loaded_batch_ts
FROM current_lines needed
LEFT JOIN loaded USING (sales_order_id, sales_order_detail_id)
WHERE loaded.batch_ts IS NULL
   OR needed.order_qty IS DISTINCT FROM loaded.order_qty
   OR needed.product_id IS DISTINCT FROM loaded.product_id
   OR needed.unit_price IS DISTINCT FROM loaded.unit_price
   OR needed.unit_price_discount IS DISTINCT FROM loaded.unit_price_discount
   OR needed.line_total IS DISTINCT FROM loaded.line_total
