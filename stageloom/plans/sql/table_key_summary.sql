-- Each paired table with the name, width and surrogate formula of its key.
-- uses: table_map, primary_keys
SELECT table_schema, table_name, new_table_name, pk_columns, pk_tables,
       if(pk_columns = 2, new_table_name || '_ID', column_name) AS primary_key_name,
       if(pk_columns = 2, new_table_name || '_ID', new_column_name) AS new_primary_key_name,
       if(pk_columns = 2, printf('(%s * 1000000000000 + %s)::NUMERIC(24,0)', key_part_2, key_part_1), NULL)
           AS new_primary_key_expression,
       if(pk_columns = 2, printf('%s,%s', key_part_2, key_part_1), NULL) AS new_primary_key_unique_columns
FROM table_map LEFT JOIN (FROM primary_keys WHERE ordinal_position = 1) USING (table_schema, table_name)
