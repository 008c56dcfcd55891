SELECT strftime(batch_ts, 'silver/Retail/SalesOrderHeader/%Y/%m/%d') AS folder_path, batch_ts,
       count(*) AS row_count, coalesce(sum(total_due), 0) AS total_due_sum
FROM (SELECT DISTINCT * FROM bronze_order_header)
GROUP BY batch_ts
QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY batch_ts::DATE)
