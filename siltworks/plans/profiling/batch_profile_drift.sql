WITH batches AS (
    SELECT batch_ts, column_name, count(*) AS records, count(*) - count(value) AS nulls,
           sum(length(value)) AS chars
    FROM feed_cells
    GROUP BY ALL
)
SELECT own.batch_ts, own.column_name, own.records AS row_count, own.nulls / own.records AS null_share,
       own.chars / (own.records - own.nulls) AS mean_length,
       sum(past.nulls) / sum(past.records) AS earlier_null_share,
       sum(past.chars) / sum(past.records - past.nulls) AS earlier_mean_length,
       coalesce(4 * abs(own.nulls * sum(past.records) - sum(past.nulls) * own.records)
                > own.records * sum(past.records), false) AS drifted
FROM batches own
LEFT JOIN batches past ON past.column_name = own.column_name AND past.batch_ts < own.batch_ts
GROUP BY own.batch_ts, own.column_name, own.records, own.nulls, own.chars
