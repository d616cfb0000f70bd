-- The staged events that fail validation, with the first reason.
-- uses: stage_application_events
SELECT application_event_id, job_id, user_id, _dlt_load_id,
       CASE WHEN _dlt_load_id_num IS NULL THEN 'bad_load_id'
            WHEN _row_iteration_num IS NULL THEN 'bad_version'
            WHEN job_id IS NULL AND user_id IS NULL THEN NULL
            WHEN job_id IS NULL OR user_id IS NULL THEN 'partial_key'
            WHEN job_application_id IS NULL THEN 'key_out_of_range'
            WHEN is_known IS NULL THEN 'orphan' END AS reason
FROM stage_application_events
LEFT JOIN (SELECT DISTINCT job_id, user_id, true AS is_known FROM raw_job_applications) USING (job_id, user_id)
WHERE reason IS NOT NULL
