WITH keyed AS (
    SELECT *, regexp_replace(customer_id, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS bare,
           CASE WHEN bare IS NULL THEN '-1'
                WHEN regexp_full_match(bare, '\d+') THEN coalesce(nullif(ltrim(bare, '0'), ''), '0')
                ELSE bare END AS merge_key
    FROM bronze_customer_feed
)
SELECT batch_ts, merge_key, count(*) AS record_count, min(record_id) AS first_record_id,
       count(DISTINCT [feed_timestamp, full_name, email_address, loyalty_points, member_number,
                       credit_limit, signup_date, postal_code, notes, fax]) AS variants,
       batch_ts > min(batch_ts) OVER (PARTITION BY merge_key) AS hits_target
FROM keyed
GROUP BY batch_ts, merge_key
QUALIFY record_count >= 2
