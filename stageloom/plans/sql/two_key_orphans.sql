-- The pairs that events refer to and that no application has.
SELECT job_id, user_id, count(*) AS event_rows, count(DISTINCT id) AS event_count,
       job_id IN (SELECT id FROM raw_jobs) AS job_known, user_id IN (SELECT user_id FROM raw_users) AS user_known
FROM raw_application_event_fact ANTI JOIN raw_job_applications USING (job_id, user_id)
WHERE job_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY job_id, user_id
