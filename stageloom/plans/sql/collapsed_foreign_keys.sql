-- Each two-column foreign key as one link on its parent's surrogate.
-- uses: foreign_keys, table_key_summary
SELECT constraint_schema, constraint_name || '--NEW' AS constraint_name, a.fk_table_schema, a.fk_table_name,
       s.new_primary_key_name AS fk_new_column_name,
       printf('(%s * 1000000000000 + %s)::NUMERIC(24,0)', b.fk_column_name, a.fk_column_name) AS fk_expression,
       a.pk_table_schema, a.pk_table_name,
       b.fk_column_name || ',' || a.fk_column_name = s.new_primary_key_unique_columns AS parts_agree
FROM foreign_keys a
JOIN foreign_keys b USING (constraint_schema, constraint_name)
JOIN table_key_summary s ON s.table_schema = a.pk_table_schema AND s.table_name = a.pk_table_name
WHERE a.fk_columns = 2 AND a.pk_columns = 2 AND a.ordinal_position < b.ordinal_position
  AND 1 IN (a.ordinal_position, b.ordinal_position)
