-- One row per feed record and text column, with what its value could be read as.
SELECT record_id, batch_ts, column_name, value,
       regexp_replace(value, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS bare,
       regexp_full_match(bare, '-?\d+(\.\d+)?') AS is_number,
       if(regexp_full_match(bare, '-?\d+'), try_cast(bare AS BIGINT), NULL) AS as_whole,
       if(regexp_full_match(bare, '\d{4}-\d\d-\d\d([ \t\n\v\f\r]+([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              AND bare[1:4] <> '0000',
          try_cast(regexp_replace(bare, '[ \t\n\v\f\r]+', ' ') AS TIMESTAMP), NULL) AS as_time,
       ltrim(split_part(bare, '.', 1), '-') AS whole_digits,
       split_part(bare, '.', 2) AS fraction_digits
FROM bronze_customer_feed
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    customer_id, feed_timestamp, full_name, email_address, loyalty_points, member_number,
    credit_limit, signup_date, postal_code, notes, fax))
