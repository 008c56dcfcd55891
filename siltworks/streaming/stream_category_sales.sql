SELECT product_category_id, count(*) AS line_count, coalesce(sum(order_qty), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0) AS revenue
FROM current_lines LEFT JOIN current_products USING (product_id)
GROUP BY product_category_id
