WITH costs AS (
    SELECT product_id, modified_date AS since, standard_cost
    FROM bronze_product
    WHERE standard_cost IS NOT NULL AND modified_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, modified_date ORDER BY batch_ts DESC) = 1
), costed AS (
    SELECT product_id, line_total, order_qty,
           coalesce(arg_max(standard_cost, since) FILTER (since <= order_date),
                    arg_min(standard_cost, since)) AS unit_cost
    FROM current_lines
    JOIN current_orders USING (sales_order_id)
    JOIN costs USING (product_id)
    WHERE order_qty IS NOT NULL AND line_total IS NOT NULL AND order_date IS NOT NULL
    GROUP BY sales_order_id, sales_order_detail_id, product_id, line_total, order_qty
)
SELECT product_id, count(*) AS line_count, sum(line_total) AS revenue,
       sum(order_qty * unit_cost)::DECIMAL(38, 6) AS cost_amount, revenue - cost_amount AS margin
FROM costed
GROUP BY product_id
