WITH stored AS (SELECT mark FROM retail_watermarks WHERE table_name = 'SalesOrderDetail')
SELECT * EXCLUDE (batch_ts, first_ts)
FROM current_lines
WHERE NOT EXISTS (SELECT * FROM stored) OR modified_date > (SELECT mark FROM stored)
