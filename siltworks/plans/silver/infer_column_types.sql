SELECT batch_ts, column_name, inferred_type, value_count FROM feed_types
