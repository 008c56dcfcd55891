WITH RECURSIVE steps AS (
    SELECT child.product_category_id AS id, parent.product_category_id AS parent_id
    FROM current_categories child
    LEFT JOIN current_categories parent ON parent.product_category_id = child.parent_product_category_id
), reached(below, above) AS (
    SELECT id, id FROM steps
    UNION
    SELECT below, parent_id FROM reached JOIN steps ON id = above WHERE parent_id IS NOT NULL
), placed AS (
    SELECT below AS product_category_id, max(id) FILTER (parent_id IS NULL) AS root_category_id,
           if(root_category_id IS NULL, NULL, count(*) - 1)::INTEGER AS tree_depth
    FROM reached JOIN steps ON id = above
    GROUP BY below
)
SELECT placed.*, count(DISTINCT below) AS subtree_categories,
       count(DISTINCT product.product_id) AS subtree_products,
       coalesce(sum(line_total), 0) AS subtree_revenue
FROM placed
JOIN reached ON above = placed.product_category_id
LEFT JOIN current_products product ON product.product_category_id = below
LEFT JOIN current_lines line ON line.product_id = product.product_id
GROUP BY ALL
