-- Exact copies among the rows of each extract and raw table.
WITH copies(table_name, n) AS (
    SELECT 'src_tables', count(*) FROM src_tables t GROUP BY t
    UNION ALL SELECT 'src_columns', count(*) FROM src_columns t GROUP BY t
    UNION ALL SELECT 'src_constraints', count(*) FROM src_constraints t GROUP BY t
    UNION ALL SELECT 'src_key_columns', count(*) FROM src_key_columns t GROUP BY t
    UNION ALL SELECT 'src_references', count(*) FROM src_references t GROUP BY t
    UNION ALL SELECT 'raw_users', count(*) FROM raw_users t GROUP BY t
    UNION ALL SELECT 'raw_jobs', count(*) FROM raw_jobs t GROUP BY t
    UNION ALL SELECT 'raw_job_applications', count(*) FROM raw_job_applications t GROUP BY t
    UNION ALL SELECT 'raw_application_event_fact', count(*) FROM raw_application_event_fact t GROUP BY t
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(*) FILTER (n > 1) AS repeated_groups, max(n) AS most_copies
FROM copies
GROUP BY ALL
