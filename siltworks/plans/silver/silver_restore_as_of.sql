SELECT address_id AS a_address_id,
       coalesce(COLUMNS(['address_line1', 'address_line2', 'city', 'state_province',
                         'country_region', 'postal_code']), 'NA') AS "a_\0",
       coalesce(modified_date, TIMESTAMP '1900-01-01') AS a_modified_date,
       'etl' AS created_by, min(batch_ts) OVER (PARTITION BY address_id) AS created_date,
       'etl' AS last_updated_by, batch_ts AS last_updated_date
FROM bronze_address
WHERE batch_ts <= TIMESTAMP '2024-06-15'
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY batch_ts DESC) = 1
