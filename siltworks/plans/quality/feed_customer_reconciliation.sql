WITH delivered AS (
    SELECT trim(customer_id, ' ')::BIGINT AS id, email_address
    FROM bronze_customer_feed
    WHERE regexp_full_match(trim(customer_id, ' '), '\d{1,18}')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_ts DESC, record_id DESC) = 1
)
SELECT coalesce(stored.customer_id, id) AS customer_id,
       nullif(lower(trim(stored.email_address, ' ')), '') AS database_email,
       nullif(lower(trim(delivered.email_address, ' ')), '') AS feed_email,
       CASE WHEN id IS NULL THEN 'database_only'
            WHEN stored.customer_id IS NULL THEN 'feed_only'
            WHEN database_email = feed_email THEN 'same'
            WHEN database_email <> feed_email THEN 'different'
            ELSE 'email_missing' END AS outcome
FROM current_customers stored
FULL JOIN delivered ON id = stored.customer_id
