-- Values that go into, and are damaged by, each conversion that can lose information.
-- uses: timestamp_profile, raw_versions, decoded_load_ids, decoded_row_versions
-- uses: stage_job_applications, stage_application_events
SELECT table_name, staged_column, total_rows AS input_values, has_time_count AS lost_values
FROM timestamp_profile
JOIN (VALUES ('DATE_OF_BIRTH', 'birth_date'), ('DELETED_ON', 'deleted_date'), ('TERMS_DATE', 'terms_date'),
             ('EXPIRES_ON', 'expires_date'), ('INTERVIEW_DATE', 'interview_date')) dates(column_name, staged_column)
    USING (column_name)
UNION ALL
SELECT table_name, '_dlt_load_id_num', count(*), count(*) - count(_dlt_load_id_num)
FROM raw_versions JOIN decoded_load_ids USING (_dlt_load_id) GROUP BY table_name
UNION ALL
SELECT table_name, if(table_name = 'JOB_APPLICATIONS', '_app_row_iteration_num', '_row_iteration_num'),
       count(row_version), count(row_version) - count(version_number)
FROM raw_versions LEFT JOIN decoded_row_versions USING (row_version) GROUP BY table_name
UNION ALL
SELECT 'JOB_APPLICATIONS', 'job_application_id', count(*), count(*) - count(job_application_id)
FROM stage_job_applications
UNION ALL
SELECT 'APPLICATION_EVENT_FACT', 'job_application_id', count(*), count(*) - count(job_application_id)
FROM stage_application_events WHERE job_id IS NOT NULL AND user_id IS NOT NULL
