SELECT * FROM bronze_address
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY batch_ts DESC) = 1
