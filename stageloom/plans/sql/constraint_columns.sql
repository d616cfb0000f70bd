-- Each declared key column once, with its warehouse names where it is mapped.
-- uses: column_map
SELECT k.constraint_schema, k.constraint_name, k.constraint_type, k.ordinal_position,
       ms_table_schema, ms_table_name, ms_column_name,
       m.table_schema, m.table_name, m.column_name, m.new_column_name
FROM (
    SELECT DISTINCT constraint_schema, constraint_name, constraint_type, ordinal_position,
           table_schema AS ms_table_schema, table_name AS ms_table_name, column_name AS ms_column_name
    FROM src_constraints
    JOIN src_key_columns USING (constraint_schema, constraint_name, table_schema, table_name)
) k
LEFT JOIN column_map m USING (ms_table_schema, ms_table_name, ms_column_name)
