WITH numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw_line
    FROM landed_files
)
SELECT *,
       list_transform(
           regexp_extract_all(raw_line || ',', '([^",]*|"(?:[^"]|"")*"),', 1),
           lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields,
       CASE WHEN NOT regexp_full_match(raw_line || ',', '(([^",]*|"([^"]|"")*"),)+') THEN 'bad_quote'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
FROM numbered
WHERE line_no > 1 AND raw_line <> ''
