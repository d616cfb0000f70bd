-- Foreign key columns paired with the primary key that they name.
-- uses: constraint_columns, table_key_summary, table_map, primary_keys
SELECT DISTINCT c.constraint_schema, c.constraint_name, c.ordinal_position,
       c.table_schema AS fk_table_schema, c.table_name AS fk_table_name, c.column_name AS fk_column_name,
       if(s.primary_key_name = c.column_name, s.new_primary_key_name, c.new_column_name) AS fk_new_column_name,
       p.table_schema AS pk_table_schema, p.table_name AS pk_table_name, p.column_name AS pk_column_name,
       p.new_column_name AS pk_new_column_name, p.pk_columns
FROM constraint_columns c
JOIN table_key_summary s USING (table_schema, table_name)
JOIN src_references r USING (constraint_schema, constraint_name)
JOIN primary_keys p ON p.constraint_name = r.unique_constraint_name AND p.ordinal_position = c.ordinal_position
JOIN table_map t ON t.table_schema = p.table_schema AND t.table_name = p.table_name
WHERE c.constraint_type = 'FOREIGN KEY' AND t.ms_table_schema = r.unique_constraint_schema
