WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT sales_order_id, product_id FROM current_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       pair_orders * (SELECT count(DISTINCT sales_order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a
JOIN baskets b ON b.sales_order_id = a.sales_order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 3
