SELECT *, min(batch_ts) OVER (PARTITION BY sales_order_id, sales_order_detail_id) AS first_ts
FROM bronze_order_detail
QUALIFY row_number() OVER (
    PARTITION BY sales_order_id, sales_order_detail_id ORDER BY batch_ts DESC) = 1
