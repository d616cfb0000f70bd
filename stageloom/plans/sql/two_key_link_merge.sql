-- The rank-paired links after two-column links are replaced by links on the surrogate.
-- uses: secondary_keys, table_key_summary
SELECT constraint_name, fk_table_schema, fk_table_name, fk_new_column_name, pk_constraint_name,
       pk_table_schema, pk_table_name, pk_new_column_name, pk_ordinal_position, pk_total_columns
FROM secondary_keys WHERE pk_total_columns <> 2
UNION ALL
SELECT DISTINCT 'NFK_' || c.new_table_name || p.new_table_name, fk_table_schema, fk_table_name,
       p.new_primary_key_name, 'NPK_' || p.new_table_name, pk_table_schema, pk_table_name,
       p.new_primary_key_name, 1, 1
FROM secondary_keys
JOIN table_key_summary c ON c.table_schema = fk_table_schema AND c.table_name = fk_table_name
JOIN table_key_summary p ON p.table_schema = pk_table_schema AND p.table_name = pk_table_name
WHERE pk_total_columns = 2 AND fk_new_column_name = pk_new_column_name AND p.pk_columns = 2
