-- Declared foreign keys resolved through unique indexes to their parents' primary keys.
-- uses: constraint_columns, referenced_indexes, table_map, primary_keys, table_key_summary
WITH links AS (
    SELECT c.constraint_schema, c.constraint_name, c.ordinal_position,
           c.table_schema AS fk_table_schema, c.table_name AS fk_table_name, c.column_name AS fk_column_name,
           if(s.primary_key_name = c.column_name, s.new_primary_key_name, c.new_column_name)
               AS fk_new_column_name,
           count(*) OVER (PARTITION BY c.constraint_schema, c.constraint_name) AS fk_columns,
           p.table_schema AS pk_table_schema, p.table_name AS pk_table_name, p.column_name AS pk_column_name,
           p.new_column_name AS pk_new_column_name, p.pk_columns
    FROM constraint_columns c
    JOIN referenced_indexes r USING (constraint_schema, constraint_name)
    JOIN table_map t ON t.ms_table_schema = r.unique_constraint_schema AND t.ms_table_name = r.index_table
    JOIN primary_keys p
      ON p.table_schema = t.table_schema AND p.table_name = t.table_name
     AND p.ordinal_position = c.ordinal_position
    JOIN table_key_summary s ON s.table_schema = c.table_schema AND s.table_name = c.table_name
    WHERE c.constraint_type = 'FOREIGN KEY' AND r.index_count = 1
)
SELECT * REPLACE (if(fk_columns = 1 AND ends_with(fk_column_name, '_BW'),
                     pk_new_column_name, fk_new_column_name) AS fk_new_column_name)
FROM links
