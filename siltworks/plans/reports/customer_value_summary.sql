WITH totals AS (
    SELECT customer_id, count(sales_order_id) AS order_count, min(order_date) AS first_order,
           max(order_date) AS last_order, coalesce(sum(total_due), 0) AS spend
    FROM current_customers LEFT JOIN current_orders USING (customer_id)
    GROUP BY customer_id
)
SELECT *, rank() OVER (ORDER BY spend DESC) AS spend_rank,
       (sum(spend) OVER (ORDER BY spend DESC))::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM totals
