-- Each version of each advert with its rank, successor and deliveries.
-- uses: stage_jobs
WITH chosen AS (
    SELECT DISTINCT ON (job_id, _row_iteration_num) _dlt_load_id_num AS load, *
    FROM stage_jobs ORDER BY ALL DESC NULLS LAST
), delivered AS (
    SELECT job_id, _row_iteration_num, min(_dlt_load_id_at) AS first_loaded_at, count(*) AS deliveries
    FROM stage_jobs GROUP BY ALL
)
SELECT job_id, _row_iteration_num, (row_number() OVER history)::INT AS version_rank,
       lead(_row_iteration_num) OVER history AS next_version_num, next_version_num IS NULL AS is_current,
       first_loaded_at, deliveries, title, salary_to, live_until, paid
FROM chosen JOIN delivered USING (job_id, _row_iteration_num)
WINDOW history AS (PARTITION BY job_id ORDER BY _row_iteration_num)
