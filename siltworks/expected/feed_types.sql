SELECT batch_ts, column_name,
       greatest(max(length(fraction_digits)), 2) AS scale,
       greatest(max(length(whole_digits)) + scale, 18) AS digits,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(try_cast(as_whole AS INTEGER)) = count(value) THEN 'int'
            WHEN count(as_whole) = count(value) THEN 'bigint'
            WHEN bool_and(is_number) AND digits <= 38 THEN 'decimal(' || digits || ',' || scale || ')'
            WHEN count(as_time) = count(value) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM feed_cells
GROUP BY batch_ts, column_name
