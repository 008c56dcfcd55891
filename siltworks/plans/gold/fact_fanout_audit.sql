WITH fanned AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, total_due,
           row_number() OVER (PARTITION BY sales_order_id) = 1 AS is_first_line,
           if(customer.customer_id IS NULL OR product.product_id IS NULL, 0,
              greatest(1, (SELECT count(*) FROM current_links link
                           WHERE link.customer_id = customer.customer_id))
              * greatest(1, (SELECT count(*) FROM current_texts bridge
                             WHERE source_table = 'ProductModelProductDescription'
                               AND bridge.product_model_id = product.product_model_id))) AS fanout
    FROM current_lines line
    JOIN current_orders head USING (sales_order_id)
    LEFT JOIN current_customers customer ON customer.customer_id = head.customer_id
    LEFT JOIN current_products product ON product.product_id = line.product_id
)
SELECT order_month, count(*) AS line_count, count(*) FILTER (fanout = 0) AS dropped_lines,
       sum(fanout)::BIGINT AS fact_rows, max(fanout) AS max_fanout,
       coalesce(sum(fanout * total_due), 0) AS summed_sales_amount,
       coalesce(sum(total_due) FILTER (is_first_line), 0) AS true_sales_amount
FROM fanned
GROUP BY order_month
