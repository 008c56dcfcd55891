WITH texts AS (
    SELECT source_table,
           coalesce(product_model_id, -1) AS model_id,
           coalesce(product_description_id, -1) AS description_id,
           coalesce(COLUMNS(['culture', 'name', 'catalog_description', 'description']), 'NA')
    FROM current_texts
)
SELECT product.*, category.pc_name, wording.description AS pd_description, model.name AS pm_name,
       model.catalog_description AS pm_catalog_description, bridge.culture AS pmpd_culture
FROM silver_products product
LEFT JOIN (SELECT *, coalesce(name, 'NA') AS pc_name FROM current_categories) category
    ON category.product_category_id = p_product_category_id
LEFT JOIN (SELECT * FROM texts WHERE source_table = 'ProductModel') model
    ON model.model_id = p_product_model_id
LEFT JOIN (SELECT * FROM texts WHERE source_table = 'ProductModelProductDescription') bridge
    ON bridge.model_id = p_product_model_id
LEFT JOIN (SELECT * FROM texts WHERE source_table = 'ProductDescription') wording
    ON wording.description_id = bridge.description_id
