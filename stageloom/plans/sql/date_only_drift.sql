-- The first load that brought each timestamp column a time of day.
-- uses: timestamp_values, decoded_load_ids
WITH judged AS (
    SELECT *, min(_dlt_load_id_num) FILTER (has_time) OVER (PARTITION BY table_name, column_name) AS first_timed_load,
           has_time IS NOT NULL AND _dlt_load_id_num < coalesce(first_timed_load, 1000000000000) AS is_clean
    FROM timestamp_values JOIN decoded_load_ids USING (_dlt_load_id)
)
SELECT table_name, column_name, first_timed_load, count(*) FILTER (is_clean) AS clean_values,
       count(DISTINCT _dlt_load_id_num) FILTER (is_clean) AS clean_loads,
       first_timed_load IS NOT NULL AND clean_values > 0 AS drifted
FROM judged
GROUP BY table_name, column_name, first_timed_load
