-- Applications that arrived after their first event, or never.
-- uses: stage_application_events, stage_job_applications
SELECT job_id, user_id, if(min(a._dlt_load_id_num) IS NULL, 'missing', 'late_parent') AS status,
       min(e._dlt_load_id_num) AS first_event_load, min(a._dlt_load_id_num) AS first_parent_load
FROM stage_application_events e LEFT JOIN stage_job_applications a USING (job_id, user_id)
WHERE job_id IS NOT NULL AND user_id IS NOT NULL AND e._dlt_load_id_num IS NOT NULL
GROUP BY job_id, user_id
HAVING first_parent_load IS NULL OR first_parent_load > first_event_load
