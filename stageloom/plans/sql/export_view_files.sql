-- The manifest of the exported view files.
-- uses: view_scripts
SELECT file_path, table_schema, table_name, strlen(ddl_script) AS byte_count,
       len(string_split(ddl_script, chr(10))) - 1 AS line_count,
       count(*) OVER (PARTITION BY file_path) - 1 AS shadowed_tables
FROM view_scripts
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY table_name, table_schema) = 1
