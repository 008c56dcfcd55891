SELECT * FROM source_versions
QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY batch_ts DESC) = 1
