WITH named AS (
    SELECT schema_name,
           if(table_name <> '', table_name, regexp_replace(file_name, '\.csv$', '')) AS source_name,
           lower(regexp_replace(source_name, '[^A-Z]', '', 'g')) || '_' AS column_prefix,
           [trim(piece, ' ') FOR piece IN string_split(primary_key_columns, ',')
            IF trim(piece, ' ') <> ''] AS pieces
    FROM source_registry
), numbered AS (
    SELECT *, unnest(if(len(pieces) > 0, generate_series(1, len(pieces)), [NULL])) AS place
    FROM named
)
SELECT DISTINCT schema_name, source_name, column_prefix, place::INTEGER AS key_position,
       column_prefix || pieces[place] AS key_column
FROM numbered
WHERE source_name <> ''
