SELECT * FROM bronze_product_category
QUALIFY row_number() OVER (PARTITION BY product_category_id ORDER BY batch_ts DESC) = 1
