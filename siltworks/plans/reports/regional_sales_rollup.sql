WITH placed AS (
    SELECT customer_id, total_due,
           coalesce(nullif(lower(trim(COLUMNS(['country_region', 'state_province', 'city']), ' ')), ''),
                    'unknown')
    FROM current_orders LEFT JOIN current_addresses ON address_id = ship_to_address_id
)
SELECT CASE WHEN city IS NOT NULL THEN 'city' WHEN state_province IS NOT NULL THEN 'state'
            WHEN country_region IS NOT NULL THEN 'country' ELSE 'total' END AS rollup_level,
       country_region, state_province, city, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_due), 0) AS total_due
FROM placed
GROUP BY ROLLUP (country_region, state_province, city)
