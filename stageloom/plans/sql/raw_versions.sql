-- Key, row version, load id and content of every raw row.
SELECT 'USERS' AS table_name, user_id::VARCHAR AS key_text, row_iteration AS row_version, _dlt_load_id,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (_dlt_load_id)))) AS content
FROM raw_users
UNION ALL
SELECT 'JOBS', id::VARCHAR, time_stamp, _dlt_load_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (_dlt_load_id))))
FROM raw_jobs
UNION ALL
SELECT 'JOB_APPLICATIONS', job_id || ',' || user_id, app_row_iteration, _dlt_load_id,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (_dlt_load_id))))
FROM raw_job_applications
UNION ALL
SELECT 'APPLICATION_EVENT_FACT', id::VARCHAR, row_iteration, _dlt_load_id,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (_dlt_load_id))))
FROM raw_application_event_fact
