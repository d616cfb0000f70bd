-- Each current event with its current application, advert and user.
-- uses: stage_application_events, current_job_applications, current_jobs, upsert_staged_users
SELECT e.application_event_id, e.job_application_id, e.job_id, e.occurred_date, e.event_type, a.status,
       a.applied_date, j.title, j.recruiter_user_id, u.contact_channel_id
FROM (
    SELECT DISTINCT ON (application_event_id) _row_iteration_num AS version, _dlt_load_id_num AS load, *
    FROM stage_application_events ORDER BY ALL DESC NULLS LAST
) e
LEFT JOIN current_job_applications a ON a.job_application_id = e.job_application_id
LEFT JOIN current_jobs j ON j.job_id = e.job_id
LEFT JOIN upsert_staged_users u ON u.user_id = e.user_id
