WITH dated AS (
    SELECT CASE WHEN online_order_flag THEN 'online' WHEN NOT online_order_flag THEN 'offline'
                ELSE 'unknown' END AS channel,
           order_date::DATE AS sales_day, sales_order_id, total_due
    FROM current_orders
    WHERE order_date IS NOT NULL
), calendar AS (
    SELECT channel,
           unnest((SELECT generate_series(min(sales_day), max(sales_day), INTERVAL 1 DAY)
                   FROM dated))::DATE AS sales_day
    FROM (SELECT DISTINCT channel FROM dated)
), daily AS (
    SELECT channel, sales_day, count(sales_order_id) AS order_count,
           coalesce(sum(total_due), 0) AS amount
    FROM calendar LEFT JOIN dated USING (channel, sales_day)
    GROUP BY ALL
)
SELECT *,
       sum(amount) OVER (PARTITION BY channel ORDER BY sales_day RANGE INTERVAL 27 DAY PRECEDING)
           AS amount_28_days,
       sum(amount) OVER (PARTITION BY channel, year(sales_day) ORDER BY sales_day)
           AS amount_year_to_date
FROM daily
