-- Every stored or proposed watermark that is a real time, with that time.
SELECT text, try_cast(text AS TIMESTAMP) AS mark
FROM (SELECT watermark_value AS text FROM source_registry
      UNION SELECT new_watermark_value FROM run_reports)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
  AND year(try_cast(text AS TIMESTAMP)) >= 1
