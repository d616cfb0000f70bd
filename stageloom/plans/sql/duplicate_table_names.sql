-- Tables that share their standard name.
-- uses: table_map
SELECT table_schema, table_name, new_table_name, count(*) OVER (PARTITION BY new_table_name) AS name_count,
       count(*) OVER (PARTITION BY new_table_name, table_schema) AS same_schema_count
FROM table_map
QUALIFY name_count > 1
