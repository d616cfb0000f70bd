-- One surrogate entry per two-column primary key.
-- uses: primary_keys, table_map, column_map
SELECT k.table_schema, k.table_name, 'PK-' || k.table_name AS constraint_name,
       t.new_table_name || '_ID' AS column_name, 0 AS ordinal_position, k.key_part_1, k.key_part_2,
       bool_and(c.data_type = 'NUMBER' AND c.numeric_scale IS NOT DISTINCT FROM 0) AS numeric_parts
FROM primary_keys k
JOIN table_map t USING (table_schema, table_name)
JOIN column_map c USING (table_schema, table_name)
WHERE k.pk_columns = 2 AND k.ordinal_position = 1 AND c.column_name IN (k.key_part_1, k.key_part_2)
GROUP BY k.table_schema, k.table_name, t.new_table_name, k.key_part_1, k.key_part_2
