-- The current staged row of each job advert.
-- uses: stage_jobs
SELECT * EXCLUDE (version, load) FROM (
    SELECT DISTINCT ON (job_id) _row_iteration_num AS version, _dlt_load_id_num AS load, *
    FROM stage_jobs ORDER BY ALL DESC NULLS LAST
)
