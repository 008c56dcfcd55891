WITH stated AS (
    SELECT sales_order_id, coalesce(COLUMNS(['sub_total', 'tax_amt', 'freight', 'total_due']), 0)
    FROM current_orders
), summed AS (
    SELECT sales_order_id, sum(coalesce(line_total, 0)) AS line_sum FROM current_lines GROUP BY ALL
)
SELECT sales_order_id, 'no_lines' AS problem, sub_total::DECIMAL(38, 6) AS stated_amount,
       0::DECIMAL(38, 6) AS computed_amount
FROM stated ANTI JOIN summed USING (sales_order_id)
UNION ALL
SELECT sales_order_id, 'no_header', 0, line_sum FROM summed ANTI JOIN stated USING (sales_order_id)
UNION ALL
SELECT sales_order_id, 'sub_total', sub_total, line_sum
FROM stated JOIN summed USING (sales_order_id)
WHERE abs(sub_total - line_sum) > 0.01
UNION ALL
SELECT sales_order_id, 'total_due', total_due, sub_total + tax_amt + freight
FROM stated
WHERE abs(total_due - (sub_total + tax_amt + freight)) > 0.01
