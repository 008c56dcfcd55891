SELECT customer_id AS c_customer_id, name_style AS c_name_style,
       coalesce(COLUMNS(['title', 'first_name', 'middle_name', 'last_name', 'suffix',
                         'company_name', 'sales_person', 'email_address', 'phone',
                         'password_hash', 'password_salt']), 'NA') AS "c_\0",
       coalesce(modified_date, TIMESTAMP '1900-01-01') AS c_modified_date,
       'etl' AS created_by, first_ts AS created_date,
       'etl' AS last_updated_by, batch_ts AS last_updated_date
FROM current_customers
