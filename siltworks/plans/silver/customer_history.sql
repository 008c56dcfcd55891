WITH tracked AS (
    SELECT DISTINCT customer_id, company_name, sales_person, email_address, phone, batch_ts,
           [company_name, sales_person, email_address, phone] AS content
    FROM bronze_customer
), openers AS (
    SELECT * FROM tracked
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY batch_ts)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no,
       company_name, sales_person, email_address, phone,
       batch_ts AS valid_from, lead(batch_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openers
WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_ts)
