-- Applications that each load inserted, updated, resent or delivered late.
-- uses: stage_job_applications
WITH deliveries AS (
    SELECT a._dlt_load_id_num, max(a._app_row_iteration_num) AS delivered, max(b._app_row_iteration_num) AS known
    FROM stage_job_applications a
    LEFT JOIN stage_job_applications b
      ON b.job_id = a.job_id AND b.user_id = a.user_id AND b._dlt_load_id_num < a._dlt_load_id_num
    WHERE a._dlt_load_id_num IS NOT NULL AND a._app_row_iteration_num IS NOT NULL
    GROUP BY a.job_id, a.user_id, a._dlt_load_id_num
)
SELECT _dlt_load_id_num, count(*) - count(known) AS inserted_keys, count(*) FILTER (delivered > known) AS updated_keys,
       count(*) FILTER (delivered = known) AS resent_keys, count(*) FILTER (delivered < known) AS late_keys
FROM deliveries
GROUP BY ALL
