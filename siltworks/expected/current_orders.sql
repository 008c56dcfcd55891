SELECT *, min(batch_ts) OVER (PARTITION BY sales_order_id) AS first_ts
FROM bronze_order_header
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY batch_ts DESC) = 1
