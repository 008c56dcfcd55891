WITH runs AS (SELECT * FROM reports WHERE report_kind = 'run')
SELECT report_id, pipeline_group_id, schema_name, table_name, file_name, table_load_status,
       job_duration,
       CASE WHEN pipeline_group_id IS NULL THEN 'no_group'
            WHEN pipeline_group_id IN (SELECT pipeline_group_id FROM runs) THEN 'after_close'
            ELSE 'never_closed' END AS reason
FROM table_reports load
WHERE NOT EXISTS (SELECT * FROM runs run
                  WHERE run.pipeline_group_id = load.pipeline_group_id
                    AND run.report_id > load.report_id)
