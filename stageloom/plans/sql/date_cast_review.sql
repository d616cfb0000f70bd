-- Timestamp columns that are staged as dates, with their profile.
-- uses: column_plan, timestamp_profile
SELECT table_schema, table_name, column_name, new_column_name, if(is_date_only, 'profile', 'name') AS decided_by,
       total_rows, has_time_count
FROM column_plan LEFT JOIN timestamp_profile USING (table_schema, table_name, column_name)
WHERE origin = 'source' AND new_column_type = 'DATE' AND data_type <> 'DATE'
