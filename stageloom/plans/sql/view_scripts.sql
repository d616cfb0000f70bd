-- The script of every staged view.
-- uses: view_select_items, table_map
WITH sections AS (
    SELECT table_schema, table_name, category_name,
           '    -- Category: ' || category_name || chr(10)
               || string_agg('    ' || select_item, E',\n' ORDER BY column_order) AS section
    FROM view_select_items GROUP BY table_schema, table_name, category_name
), bodies AS (
    SELECT table_schema, table_name, string_agg(section, E',\n' ORDER BY category_name) AS body
    FROM sections GROUP BY ALL
)
SELECT table_schema, table_name, new_table_name,
       printf('%s/STG_%s.sql', table_schema, new_table_name) AS file_path,
       concat_ws(chr(10), '-- ' || repeat('=', 64), printf('-- View: %s.STG_%s', table_schema, new_table_name),
                 printf('-- Source: %s.%s', table_schema, table_name), '-- ' || repeat('=', 64), '',
                 printf('CREATE OR REPLACE VIEW %s.STG_%s AS', table_schema, new_table_name), 'SELECT', body,
                 printf('FROM %s.%s', table_schema, table_name), ';', '') AS ddl_script
FROM bodies JOIN table_map USING (table_schema, table_name)
