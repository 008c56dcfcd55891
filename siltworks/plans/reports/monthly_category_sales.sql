WITH sums AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category.product_category_id,
           category.name AS category_name, count(DISTINCT sales_order_id) AS order_count,
           coalesce(sum(order_qty), 0)::BIGINT AS units, coalesce(sum(line_total), 0) AS revenue
    FROM current_lines
    JOIN current_orders USING (sales_order_id)
    LEFT JOIN current_products product USING (product_id)
    LEFT JOIN current_categories category
        ON category.product_category_id = product.product_category_id
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT own.*,
       own.revenue::DOUBLE / nullif(sum(own.revenue) OVER (PARTITION BY own.order_month), 0)::DOUBLE
           AS month_share,
       past.revenue AS revenue_year_before
FROM sums own
LEFT JOIN sums past ON past.order_month = own.order_month - INTERVAL 12 MONTH
 AND past.product_category_id IS NOT DISTINCT FROM own.product_category_id
