WITH cells AS (
    SELECT *, trim(fields[list_position(header, 'customer_id')], ' ') AS key_text,
           unnest(list_distinct(header)) AS column_name
    FROM landed_lines
    WHERE starts_with(file_path, 'landing/FileIngest/CustomerSourceDrop/') AND reason IS NULL
)
SELECT key_text::BIGINT AS customer_id, column_name,
       fields[list_position(header, column_name)] AS cell_value
FROM cells
WHERE regexp_full_match(key_text, '\d{1,18}') AND column_name <> 'customer_id'
QUALIFY cell_value IS NOT NULL AND row_number() OVER (
    PARTITION BY customer_id, column_name ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
