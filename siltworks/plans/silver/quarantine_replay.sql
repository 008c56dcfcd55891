WITH cells AS (
    SELECT *,
           length(rtrim(fraction_digits, '0')) AS decimals, length(ltrim(whole_digits, '0')) AS digits,
           value IS NULL OR CASE
               WHEN column_name IN ('customer_id', 'member_number') THEN as_whole IS NOT NULL
               WHEN column_name IN ('loyalty_points', 'postal_code')
                   THEN try_cast(as_whole AS INTEGER) IS NOT NULL
               WHEN column_name IN ('feed_timestamp', 'signup_date') THEN as_time IS NOT NULL
               WHEN column_name = 'credit_limit' THEN is_number AND decimals <= 3 AND digits <= 15
               ELSE true END AS fits_narrow,
           fits_narrow OR column_name = 'postal_code'
               OR column_name IN ('loyalty_points', 'member_number', 'credit_limit')
                  AND is_number AND decimals <= 6 AND digits <= 32 AS fits_wide
    FROM feed_cells
), records AS (
    SELECT record_id, batch_ts, bool_and(fits_narrow) AS loaded, bool_and(fits_wide) AS accepted,
           coalesce(max(as_whole) FILTER (column_name = 'customer_id'), -1) AS row_key,
           coalesce(max(as_time) FILTER (column_name = 'feed_timestamp'), '1900-01-01') AS changed
    FROM cells
    GROUP BY record_id, batch_ts
)
SELECT record_id, batch_ts, if(accepted, row_key, NULL) AS customer_id,
       CASE WHEN NOT accepted THEN 'still_bad'
            WHEN row_number() OVER (PARTITION BY row_key, accepted
                                    ORDER BY batch_ts DESC, changed DESC, record_id DESC) > 1
                THEN 'superseded'
            WHEN bool_or(loaded) OVER (PARTITION BY row_key) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM records
QUALIFY NOT loaded
