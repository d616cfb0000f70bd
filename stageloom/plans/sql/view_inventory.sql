-- All views, numbered in deployment order.
-- uses: view_scripts
SELECT row_number() OVER (ORDER BY table_schema, new_table_name, table_name) AS view_number, table_schema,
       table_name AS source_table, new_table_name AS view_name,
       printf('%s.STG_%s', table_schema, new_table_name) AS full_view_name, file_path,
       length(ddl_script) AS script_length
FROM view_scripts
