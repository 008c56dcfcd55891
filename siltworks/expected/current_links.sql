SELECT * FROM bronze_customer_address
QUALIFY row_number() OVER (PARTITION BY customer_id, address_id ORDER BY batch_ts DESC) = 1
