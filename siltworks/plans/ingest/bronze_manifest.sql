SELECT * FROM bronze_entries WHERE schema_name IN (SELECT schema_name FROM source_registry)
