WITH shown AS (
    SELECT DISTINCT sales_order_id, batch_ts,
           strftime(COLUMNS(['order_date', 'due_date', 'ship_date']), '%Y-%m-%d %H:%M:%S.%f'),
           COLUMNS(* EXCLUDE (sales_order_id, batch_ts, modified_date, order_date, due_date,
                              ship_date))::VARCHAR
    FROM bronze_order_header
)
SELECT sales_order_id, batch_ts, column_name,
       lag(batch_ts) OVER in_order AS previous_batch_ts,
       lag(new_value) OVER in_order AS old_value, new_value
FROM shown
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (sales_order_id, batch_ts))))
WINDOW in_order AS (PARTITION BY sales_order_id, column_name ORDER BY batch_ts)
QUALIFY previous_batch_ts IS NOT NULL AND old_value IS DISTINCT FROM new_value
