SELECT file_path, line_no,
       fields[list_position(header, 'customer_id')] AS customer_id,
       fields[list_position(header, 'feed_timestamp')] AS feed_timestamp,
       fields[list_position(header, 'full_name')] AS full_name,
       fields[list_position(header, 'email_address')] AS email_address,
       fields[list_position(header, 'loyalty_points')] AS loyalty_points,
       fields[list_position(header, 'member_number')] AS member_number,
       fields[list_position(header, 'credit_limit')] AS credit_limit,
       fields[list_position(header, 'signup_date')] AS signup_date,
       fields[list_position(header, 'postal_code')] AS postal_code,
       fields[list_position(header, 'notes')] AS notes,
       fields[list_position(header, 'fax')] AS fax,
       fields[list_position(header, 'referrer')] AS referrer
FROM landed_lines
WHERE starts_with(file_path, 'landing/FileIngest/CustomerSourceDrop/') AND reason IS NULL
