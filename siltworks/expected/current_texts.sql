SELECT * FROM bronze_product_text
QUALIFY row_number() OVER (
    PARTITION BY source_table, product_model_id, product_description_id, culture
    ORDER BY batch_ts DESC) = 1
