-- For each declared reference, the unique indexes that bear the name it refers to.
-- uses: unique_indexes
SELECT r.*, count(i.index_name) AS index_count, min(i.table_name) AS index_table, min(i.pk_name) AS pk_name
FROM (
    SELECT DISTINCT constraint_schema, constraint_name, unique_constraint_schema, unique_constraint_name
    FROM src_references
) r
LEFT JOIN unique_indexes i
  ON i.table_schema = r.unique_constraint_schema AND i.index_name = r.unique_constraint_name
GROUP BY ALL
