-- The tables that own each primary key column's name.
-- uses: primary_keys, table_map
WITH keys AS (
    SELECT *, pk_columns = 1 AND new_column_name = new_table_name || '_ID' AS owns_name
    FROM primary_keys JOIN table_map USING (table_schema, table_name)
)
SELECT k.table_schema, k.table_name, k.ordinal_position, k.new_column_name, k.owns_name,
       count(m.table_name) AS master_count, count(m.table_name) > 0 AS is_master_id,
       first(m.table_schema ORDER BY m.table_schema, m.table_name) AS master_schema,
       first(m.table_name ORDER BY m.table_schema, m.table_name) AS master_table
FROM keys k
LEFT JOIN keys m ON m.owns_name AND m.new_column_name = k.new_column_name AND m.table_name <> k.table_name
GROUP BY ALL
