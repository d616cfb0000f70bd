-- Each reference of each raw row; the parent's key is null if any of its parts is.
SELECT 'USERS' AS table_name, user_id::VARCHAR AS key_text, 'CREATED_USER_ID' AS column_names,
       'USERS' AS parent_table, created_user_id::VARCHAR AS parent_key
FROM raw_users
UNION ALL
SELECT 'JOBS', id::VARCHAR, 'ECRUITER_USER_ID', 'USERS', ecruiter_user_id::VARCHAR FROM raw_jobs
UNION ALL
SELECT 'JOB_APPLICATIONS', job_id || ',' || user_id, unnest(['JOB_ID', 'USER_ID']), unnest(['JOBS', 'USERS']),
       unnest([job_id::VARCHAR, user_id::VARCHAR])
FROM raw_job_applications
UNION ALL
SELECT 'APPLICATION_EVENT_FACT', id::VARCHAR, unnest(['CREATED_USER_ID', 'JOB_ID,USER_ID']),
       unnest(['USERS', 'JOB_APPLICATIONS']), unnest([created_user_id::VARCHAR, job_id || ',' || user_id])
FROM raw_application_event_fact
