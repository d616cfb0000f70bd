-- The current staged row of each application.
-- uses: stage_job_applications
SELECT * EXCLUDE (version, load) FROM (
    SELECT DISTINCT ON (job_id, user_id) _app_row_iteration_num AS version, _dlt_load_id_num AS load, *
    FROM stage_job_applications ORDER BY ALL DESC NULLS LAST
)
