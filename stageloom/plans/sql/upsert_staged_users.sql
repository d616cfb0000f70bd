-- The current staged row of each user.
-- uses: stage_users
SELECT * EXCLUDE (version, load) FROM (
    SELECT DISTINCT ON (user_id) _row_iteration_num AS version, _dlt_load_id_num AS load, *
    FROM stage_users ORDER BY ALL DESC NULLS LAST
)
