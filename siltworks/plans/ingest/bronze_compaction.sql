WITH distinct_rows AS (
    SELECT sales_order_id, sales_order_detail_id, batch_ts, count(*) AS copies,
           struct_update(line, batch_ts := 0)::VARCHAR AS content
    FROM bronze_order_detail line
    GROUP BY ALL
), compared AS (
    SELECT *, content = lag(content) OVER (
                  PARTITION BY sales_order_id, sales_order_detail_id ORDER BY batch_ts) AS resent
    FROM distinct_rows
)
SELECT batch_ts, sum(copies)::BIGINT AS rows_in, rows_in - count(*) AS repeated_rows,
       count(*) FILTER (resent) AS resent_rows, count(*) - resent_rows AS rows_kept
FROM compared
GROUP BY batch_ts
