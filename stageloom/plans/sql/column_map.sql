-- Warehouse columns paired with their source columns, with standard names.
-- uses: column_candidates, table_map
SELECT table_schema, table_name, w.column_name, t.ms_table_schema, t.ms_table_name,
       s.column_name AS ms_column_name, c.data_type, c.character_maximum_length, c.numeric_precision,
       c.numeric_scale, c.datetime_precision, c.ordinal_position,
       CASE w.column_name
           WHEN 'DATE_OF_BIRTH' THEN 'BIRTH_DATE'
           WHEN 'CREATED_USER_ID' THEN 'CREATED_BY_USER_ID'
           WHEN 'UPDATED_USER_ID' THEN 'UPDATED_BY_USER_ID'
           ELSE translate(replace(replace(w.column_name, 'ECRUITER', 'RECRUITER'),
                                  'RRECRUITER', 'RECRUITER'), '^$', '')
       END AS new_column_name
FROM column_candidates w
JOIN wh_columns c USING (table_schema, table_name, column_name)
JOIN column_candidates s USING (table_schema, table_name, match_key)
JOIN table_map t USING (table_schema, table_name)
WHERE w.side = 'warehouse' AND w.place = 1 AND s.side = 'source' AND s.place = 1
