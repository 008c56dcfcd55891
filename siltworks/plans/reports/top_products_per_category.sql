WITH sums AS (
    SELECT product_category_id, product_id, name AS product_name,
           coalesce(sum(order_qty), 0)::BIGINT AS units, coalesce(sum(line_total), 0) AS revenue
    FROM current_products JOIN current_lines USING (product_id)
    WHERE product_category_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_category_id,
       (row_number() OVER (PARTITION BY product_category_id ORDER BY revenue DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, units, revenue
FROM sums
QUALIFY sales_rank <= 5
