WITH newest AS (
    SELECT max(batch_ts) AS ts FROM bronze_customer_feed WHERE batch_ts::DATE = DATE '2024-06-30'
), loaded AS (
    SELECT * FROM feed_cells
    WHERE batch_ts < TIMESTAMP '2024-06-30' OR batch_ts = (SELECT ts FROM newest)
), parsed AS (
    SELECT record_id, loaded.batch_ts, column_name, value,
           CASE inferred_type
               WHEN 'string' THEN coalesce(value, 'NA')
               WHEN 'timestamp' THEN if(value IS NULL, '1900-01-01 00:00:00', as_time::VARCHAR)
               WHEN 'bigint' THEN if(value IS NULL, '-1', as_whole::VARCHAR)
               WHEN 'int' THEN if(value IS NULL, '-1', try_cast(as_whole AS INTEGER)::VARCHAR)
               ELSE CASE WHEN value IS NULL THEN '-1.'
                         WHEN is_number AND length(rtrim(fraction_digits, '0')) <= scale
                              AND length(ltrim(whole_digits, '0')) <= digits - scale
                         THEN if(regexp_matches(bare, '^-.*[1-9]'), '-', '')
                              || ltrim(whole_digits, '0') || '.' || rtrim(fraction_digits, '0') END
           END AS stored
    FROM loaded JOIN feed_types types USING (column_name)
    WHERE types.batch_ts = (SELECT min(batch_ts) FROM loaded)
), accepted AS (
    SELECT batch_ts, max(stored) FILTER (column_name = 'customer_id') AS row_key
    FROM parsed
    GROUP BY record_id, batch_ts
    HAVING count(stored) = count(*)
), per_key AS (
    SELECT min(batch_ts) < TIMESTAMP '2024-06-30' AS known,
           max(batch_ts) >= TIMESTAMP '2024-06-30' AS delivered
    FROM accepted
    GROUP BY row_key
)
SELECT 'CustomerSourceDrop' AS table_name,
       CASE WHEN (SELECT ts FROM newest) IS NULL THEN 'skipped'
            WHEN bool_or(delivered) THEN 'loaded' ELSE 'failed' END AS load_status,
       if(bool_or(delivered), (SELECT ts FROM newest), NULL) AS batch_ts,
       count(*) FILTER (NOT known) AS inserted, count(*) FILTER (known AND delivered) AS updated,
       count(*) AS silver_rows,
       (SELECT count(*) FROM bronze_customer_feed JOIN newest ON batch_ts = ts)
           - (SELECT count(*) FROM accepted JOIN newest ON batch_ts = ts) AS quarantined
FROM per_key
