-- Every value of every raw timestamp column, nulls included, with its load.
SELECT table_name, upper(column_name) AS column_name, _dlt_load_id,
       epoch_us(instant) % 86400000000 <> 0 AS has_time
FROM (
    SELECT 'USERS' AS table_name, column_name, instant, _dlt_load_id FROM raw_users
    UNPIVOT INCLUDE NULLS (instant FOR column_name IN (date_of_birth, created_on, terms_date, deleted_on))
    UNION ALL
    SELECT 'JOBS', column_name, instant, _dlt_load_id FROM raw_jobs
    UNPIVOT INCLUDE NULLS (instant FOR column_name IN (date_posted, live_until, expires_on))
    UNION ALL
    SELECT 'JOB_APPLICATIONS', column_name, instant, _dlt_load_id FROM raw_job_applications
    UNPIVOT INCLUDE NULLS (instant FOR column_name IN (applied_on, available_from, interview_date))
    UNION ALL
    SELECT 'APPLICATION_EVENT_FACT', 'occurred_at', occurred_at, _dlt_load_id
    FROM raw_application_event_fact
)
