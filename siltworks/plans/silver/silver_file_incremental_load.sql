WITH parsed AS (
    SELECT record_id, batch_ts, column_name, value,
           CASE WHEN column_name IN ('customer_id', 'member_number') THEN as_whole::VARCHAR
                WHEN column_name IN ('loyalty_points', 'postal_code')
                    THEN try_cast(as_whole AS INTEGER)::VARCHAR
                WHEN column_name IN ('feed_timestamp', 'signup_date') THEN as_time::VARCHAR
                WHEN column_name <> 'credit_limit' THEN value
                WHEN is_number AND length(rtrim(fraction_digits, '0')) <= 3
                    THEN try_cast(bare AS DECIMAL(18, 3))::VARCHAR END AS text
    FROM feed_cells
), accepted AS (
    SELECT * EXCLUDE (value) FROM parsed
    QUALIFY bool_and(value IS NULL OR text IS NOT NULL) OVER (PARTITION BY record_id)
), typed AS (
    SELECT coalesce(customer_id, '-1')::BIGINT AS csd_customer_id,
           coalesce(feed_timestamp, '1900-01-01')::TIMESTAMP AS csd_feed_timestamp,
           coalesce(full_name, 'NA') AS csd_full_name,
           coalesce(email_address, 'NA') AS csd_email_address,
           coalesce(loyalty_points, '-1')::INTEGER AS csd_loyalty_points,
           coalesce(member_number, '-1')::BIGINT AS csd_member_number,
           coalesce(credit_limit, '-1')::DECIMAL(18, 3) AS csd_credit_limit,
           coalesce(signup_date, '1900-01-01')::TIMESTAMP AS csd_signup_date,
           coalesce(postal_code, '-1')::INTEGER AS csd_postal_code,
           coalesce(notes, 'NA') AS csd_notes,
           coalesce(fax, 'NA') AS csd_fax,
           record_id, batch_ts
    FROM accepted
    PIVOT (first(text) FOR column_name IN (
        'customer_id', 'feed_timestamp', 'full_name', 'email_address', 'loyalty_points',
        'member_number', 'credit_limit', 'signup_date', 'postal_code', 'notes', 'fax'))
)
SELECT * EXCLUDE (record_id, batch_ts),
       'etl' AS created_by, min(batch_ts) OVER (PARTITION BY csd_customer_id) AS created_date,
       'etl' AS last_updated_by, batch_ts AS last_updated_date
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY csd_customer_id ORDER BY batch_ts DESC, csd_feed_timestamp DESC, record_id DESC) = 1
