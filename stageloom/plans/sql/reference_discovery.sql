-- The distinct values that each id column shares with each one-column key.
WITH cells AS (
    SELECT DISTINCT table_name, upper(name) AS column_name, value
    FROM (
        SELECT 'USERS' AS table_name, name, value FROM raw_users
        UNPIVOT INCLUDE NULLS (value FOR name IN (user_id, created_user_id, ecruiter_team_id))
        UNION ALL
        SELECT 'JOBS', name, value FROM raw_jobs
        UNPIVOT INCLUDE NULLS (value FOR name IN (id, ecruiter_user_id, updated_user_id, sector_id))
        UNION ALL
        SELECT 'JOB_APPLICATIONS', name, value FROM raw_job_applications
        UNPIVOT INCLUDE NULLS (value FOR name IN (job_id, user_id))
        UNION ALL
        SELECT 'APPLICATION_EVENT_FACT', name, value FROM raw_application_event_fact
        UNPIVOT INCLUDE NULLS (value FOR name IN (id, job_id, user_id, created_user_id))
    )
), keys AS (
    SELECT table_name AS parent_table, value, true AS is_shared
    FROM cells WHERE column_name = 'ID' OR (table_name = 'USERS' AND column_name = 'USER_ID')
), probes AS (
    SELECT *, unnest(['USERS', 'JOBS', 'APPLICATION_EVENT_FACT']) AS parent_table FROM cells WHERE column_name <> 'ID'
)
SELECT table_name, column_name, parent_table, count(value) AS distinct_values, count(is_shared) AS shared_values,
       shared_values / nullif(distinct_values, 0) AS containment, shared_values / any_value(n) AS coverage
FROM probes
LEFT JOIN keys USING (parent_table, value)
LEFT JOIN (SELECT parent_table, count(*) AS n FROM keys GROUP BY ALL) USING (parent_table)
WHERE NOT (table_name = 'USERS' AND column_name = 'USER_ID' AND parent_table = 'USERS')
GROUP BY table_name, column_name, parent_table
