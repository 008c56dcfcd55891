WITH shown AS (
    SELECT record_id, batch_ts, 'csd_' || column_name AS stored_name,
           CASE WHEN inferred_type IN ('int', 'bigint') THEN coalesce(as_whole, -1)::VARCHAR
                WHEN inferred_type = 'timestamp'
                    THEN strftime(coalesce(as_time, TIMESTAMP '1900-01-01'), '%Y-%m-%d %H:%M:%S')
                WHEN inferred_type = 'string' THEN coalesce(value, 'NA')
                WHEN value IS NULL THEN '-1.' || repeat('0', scale)
                ELSE if(regexp_matches(bare, '^-.*[1-9]'), '-', '')
                     || regexp_replace(whole_digits, '^0+(\d)', '\1')
                     || '.' || rpad(fraction_digits, scale::INTEGER, '0') END AS text
    FROM feed_cells JOIN feed_types USING (batch_ts, column_name)
    WHERE batch_ts = (SELECT min(batch_ts) FROM bronze_customer_feed)
)
SELECT * EXCLUDE (batch_ts), 'etl' AS created_by, batch_ts AS created_date,
       'etl' AS last_updated_by, batch_ts AS last_updated_date
FROM shown
PIVOT (first(text) FOR stored_name IN (
    'csd_customer_id', 'csd_feed_timestamp', 'csd_full_name', 'csd_email_address',
    'csd_loyalty_points', 'csd_member_number', 'csd_credit_limit', 'csd_signup_date',
    'csd_postal_code', 'csd_notes', 'csd_fax'))
