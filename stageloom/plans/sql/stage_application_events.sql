-- The staged application events. The surrogate is spelled out digit by digit.
-- uses: decoded_load_ids, decoded_row_versions
SELECT id AS application_event_id, created_user_id AS created_by_user_id,
       if(job_id BETWEEN 0 AND 999999999999 AND user_id BETWEEN 0 AND 999999999999,
          printf('%d%012d', user_id, job_id), NULL)::DECIMAL(24,0) AS job_application_id,
       job_id, user_id, timezone('UTC', occurred_at) AS occurred_at,
       timezone('UTC', occurred_at)::DATE AS occurred_date, detail, event_type, duration_ms, l.*,
       row_iteration AS _row_iteration, version_number AS _row_iteration_num
FROM raw_application_event_fact
JOIN decoded_load_ids l USING (_dlt_load_id)
LEFT JOIN decoded_row_versions ON row_version = row_iteration
