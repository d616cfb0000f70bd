-- The verdict of each check that should find nothing.
-- uses: duplicate_table_names, duplicate_column_names, duplicate_foreign_keys, primary_key_gaps
-- uses: collapsed_foreign_keys, surrogate_key_rows, temporal_column_plan
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'table_names' AS check_name, count(*) AS violations,
           count(DISTINCT (table_schema, table_name)) AS tables_affected
    FROM duplicate_table_names
    UNION ALL
    SELECT 'column_names', count(*), count(DISTINCT (table_schema, table_name)) FROM duplicate_column_names
    UNION ALL
    SELECT 'repeated_links', count(*), count(DISTINCT (fk_table_schema, fk_table_name))
    FROM duplicate_foreign_keys WHERE same_parent_links > 1
    UNION ALL
    SELECT 'key_columns', count(*), count(DISTINCT (table_schema, table_name))
    FROM primary_key_gaps WHERE problem IN ('unmapped', 'partial')
    UNION ALL
    SELECT 'part_names', count(*), count(DISTINCT (fk_table_schema, fk_table_name))
    FROM collapsed_foreign_keys WHERE NOT parts_agree
    UNION ALL
    SELECT 'surrogate_types', count(*), count(DISTINCT (table_schema, table_name))
    FROM surrogate_key_rows WHERE NOT numeric_parts
    UNION ALL
    SELECT 'missing_names', count(*), count(DISTINCT (table_schema, table_name))
    FROM temporal_column_plan WHERE new_column_name IS NULL
)
