WITH compared AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, row_key ORDER BY batch_ts) AS previous
    FROM source_versions
)
SELECT table_name, batch_ts, count(*) FILTER (previous IS NULL) AS inserted,
       count(*) FILTER (previous <> content) AS changed,
       count(*) FILTER (previous = content) AS unchanged,
       (sum(inserted) OVER (PARTITION BY table_name ORDER BY batch_ts))::BIGINT AS silver_rows
FROM compared
GROUP BY table_name, batch_ts
