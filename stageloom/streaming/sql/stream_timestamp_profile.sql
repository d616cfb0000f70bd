-- The running profile ends as the profile of the whole table.
-- uses: timestamp_profile
SELECT * EXCLUDE (table_schema, table_name) FROM timestamp_profile WHERE table_name = 'JOB_APPLICATIONS'
