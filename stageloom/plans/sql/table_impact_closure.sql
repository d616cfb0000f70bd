-- All direct and indirect dependents of each table.
-- uses: table_paths
SELECT parent[1] AS table_schema, parent[2] AS table_name, child[1] AS dependent_schema,
       child[2] AS dependent_table, hops
FROM table_paths
