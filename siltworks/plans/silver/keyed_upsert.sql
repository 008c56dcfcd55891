WITH marked AS (
    SELECT *, min(batch_ts) OVER () AS start_ts,
           min(batch_ts) OVER (PARTITION BY customer_id, address_id) AS first_ts,
           TIMESTAMP '2024-07-01 02:00:00' AS merge_ts
    FROM bronze_customer_address
    QUALIFY row_number() OVER (PARTITION BY customer_id, address_id ORDER BY batch_ts DESC) = 1
)
SELECT customer_id, address_id, address_type, modified_date,
       if(first_ts = start_ts, 'loader', 'merger') AS created_by,
       if(first_ts = start_ts, start_ts, merge_ts) AS created_date,
       if(batch_ts = start_ts, 'loader', 'merger') AS last_updated_by,
       if(batch_ts = start_ts, start_ts, merge_ts) AS last_updated_date
FROM marked
