-- The staged job adverts.
-- uses: decoded_load_ids, decoded_row_versions
SELECT id AS job_id, ecruiter_user_id AS recruiter_user_id, sector_id, updated_user_id AS updated_by_user_id,
       timezone('UTC', expires_on)::DATE AS expires_date, timezone('UTC', live_until) AS live_until,
       timezone('UTC', live_until)::DATE AS live_until_date, timezone('UTC', date_posted) AS posted_at,
       timezone('UTC', date_posted)::DATE AS posted_date, starts_on AS starts_date, paid, description,
       external_id, title, salary_from, salary_to, l.*, time_stamp AS _row_iteration,
       version_number AS _row_iteration_num, logo_hash
FROM raw_jobs
JOIN decoded_load_ids l USING (_dlt_load_id)
LEFT JOIN decoded_row_versions ON row_version = time_stamp
