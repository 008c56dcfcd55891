WITH waits AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           coalesce(nullif(lower(trim(ship_method, ' ')), ''), 'unknown') AS ship_method,
           ship_date::DATE - order_date::DATE AS days, ship_date > due_date AS late
    FROM current_orders
    WHERE order_date IS NOT NULL
)
SELECT order_month, ship_method, count(*) AS order_count,
       count(*) FILTER (days >= 0) AS shipped_orders, count(*) FILTER (days < 0) AS misdated_orders,
       count(*) FILTER (days >= 0 AND late) AS late_orders,
       avg(days) FILTER (days >= 0) AS mean_wait_days,
       (max(days) FILTER (days >= 0))::INTEGER AS max_wait_days
FROM waits
GROUP BY ALL
