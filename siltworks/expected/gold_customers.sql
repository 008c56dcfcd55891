SELECT customer.*, link.ca_address_type, address.* EXCLUDE (address_id)
FROM silver_customers customer
LEFT JOIN (SELECT *, coalesce(address_type, 'NA') AS ca_address_type FROM current_links) link
    ON link.customer_id = customer.c_customer_id
LEFT JOIN (
    SELECT address_id,
           coalesce(COLUMNS(['address_line1', 'address_line2', 'city', 'state_province',
                             'country_region', 'postal_code']), 'NA') AS "a_\0"
    FROM current_addresses
) address ON address.address_id = link.address_id
