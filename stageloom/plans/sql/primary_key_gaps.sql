-- Paired tables without a usable primary key.
-- uses: table_map, constraint_columns, chosen_primary_constraints
SELECT t.table_schema, t.table_name,
       CASE WHEN count(ms_column_name) = 0 THEN 'undeclared'
            WHEN count(column_name) = 0 THEN 'unmapped'
            WHEN count(column_name) < count(ms_column_name) THEN 'partial'
            WHEN count(column_name) > 2 THEN 'wide' END AS problem,
       count(ms_column_name) AS declared_columns, count(column_name) AS resolved_columns,
       string_agg(ms_column_name, ',' ORDER BY ordinal_position) FILTER (column_name IS NULL) AS missing_columns
FROM table_map t
LEFT JOIN (FROM constraint_columns JOIN chosen_primary_constraints USING (constraint_schema, constraint_name))
    USING (ms_table_schema, ms_table_name)
GROUP BY t.table_schema, t.table_name
HAVING problem IS NOT NULL
