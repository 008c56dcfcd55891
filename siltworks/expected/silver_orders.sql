SELECT sales_order_id AS soh_sales_order_id, revision_number AS soh_revision_number,
       coalesce(COLUMNS(['order_date', 'due_date', 'ship_date']), TIMESTAMP '1900-01-01') AS "soh_\0",
       status AS soh_status, online_order_flag AS soh_online_order_flag,
       coalesce(COLUMNS(['sales_order_number', 'purchase_order_number', 'account_number']), 'NA')
           AS "soh_\0",
       coalesce(COLUMNS(['customer_id', 'ship_to_address_id', 'bill_to_address_id']), -1) AS "soh_\0",
       coalesce(COLUMNS(['ship_method', 'credit_card_approval_code']), 'NA') AS "soh_\0",
       coalesce(COLUMNS(['sub_total', 'tax_amt', 'freight', 'total_due']), -1) AS "soh_\0",
       coalesce(COLUMNS(['comment', 'rowguid']), 'NA') AS "soh_\0",
       coalesce(modified_date, TIMESTAMP '1900-01-01') AS soh_modified_date,
       'etl' AS created_by, first_ts AS created_date,
       'etl' AS last_updated_by, batch_ts AS last_updated_date
FROM current_orders
