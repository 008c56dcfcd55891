SELECT batch_ts, count(*) AS row_count, count(DISTINCT sales_order_id) AS order_count,
       coalesce(sum(line_total), 0) AS line_total_sum
FROM (SELECT DISTINCT * FROM bronze_order_detail)
GROUP BY batch_ts
