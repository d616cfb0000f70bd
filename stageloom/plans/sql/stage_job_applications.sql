-- The staged applications. The surrogate is spelled out digit by digit.
-- uses: decoded_load_ids, decoded_row_versions
SELECT if(job_id BETWEEN 0 AND 999999999999 AND user_id BETWEEN 0 AND 999999999999,
          printf('%d%012d', user_id, job_id), NULL)::DECIMAL(24,0) AS job_application_id,
       job_id, user_id, timezone('UTC', applied_on) AS applied_at, timezone('UTC', applied_on)::DATE AS applied_date,
       timezone('UTC', available_from) AS available_from,
       timezone('UTC', available_from)::DATE AS available_from_date,
       timezone('UTC', interview_date)::DATE AS interview_date, is_withdrawn, cover_note, status, match_score,
       app_row_iteration AS _app_row_iteration, version_number AS _app_row_iteration_num, l.*
FROM raw_job_applications
JOIN decoded_load_ids l USING (_dlt_load_id)
LEFT JOIN decoded_row_versions ON row_version = app_row_iteration
