SELECT *, min(batch_ts) OVER (PARTITION BY customer_id) AS first_ts
FROM bronze_customer
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_ts DESC) = 1
