SELECT *, min(batch_ts) OVER (PARTITION BY product_id) AS first_ts
FROM bronze_product
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_ts DESC) = 1
