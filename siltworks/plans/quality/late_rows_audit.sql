WITH compared AS (
    SELECT *,
           max(modified_date) OVER (PARTITION BY table_name ORDER BY batch_ts
               GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before,
           max(modified_date) OVER (PARTITION BY table_name, row_key ORDER BY batch_ts) AS key_latest
    FROM source_versions
)
SELECT table_name, batch_ts, count(*) AS row_count, watermark_before,
       count(*) FILTER (modified_date IS NULL) AS undated_rows,
       count(*) FILTER (modified_date <= watermark_before) AS behind_watermark,
       count(*) FILTER (modified_date < key_latest) AS stale_overwrites
FROM compared
GROUP BY ALL
