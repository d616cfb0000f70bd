-- The staged users.
-- uses: decoded_load_ids, decoded_row_versions
SELECT user_id, contact_channel_bw AS contact_channel_id, created_user_id AS created_by_user_id,
       ecruiter_team_id AS recruiter_team_id, timezone('UTC', date_of_birth)::DATE AS birth_date,
       timezone('UTC', created_on) AS created_at, timezone('UTC', created_on)::DATE AS created_date,
       timezone('UTC', deleted_on)::DATE AS deleted_date, timezone('UTC', terms_date)::DATE AS terms_date,
       is_active, display_name, email, place_of_birth, contact_channel_bw, l.*,
       row_iteration AS _row_iteration, version_number AS _row_iteration_num
FROM raw_users
JOIN decoded_load_ids l USING (_dlt_load_id)
LEFT JOIN decoded_row_versions ON row_version = row_iteration
