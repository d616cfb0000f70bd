-- Each link on a surrogate with the columns behind it.
-- uses: foreign_keys, table_key_summary
SELECT constraint_schema, constraint_name, a.fk_table_schema, a.fk_table_name, a.fk_column_name AS fk_key_part_1,
       b.fk_column_name AS fk_key_part_2, a.pk_table_schema, a.pk_table_name, a.pk_column_name AS pk_key_part_1,
       b.pk_column_name AS pk_key_part_2, s.new_primary_key_name AS surrogate_name,
       CASE [fk_key_part_1, fk_key_part_2]
           WHEN [pk_key_part_1, pk_key_part_2] THEN 'same'
           WHEN [pk_key_part_2, pk_key_part_1] THEN 'swapped'
           ELSE 'renamed' END AS part_names
FROM foreign_keys a
JOIN foreign_keys b USING (constraint_schema, constraint_name)
JOIN table_key_summary s ON s.table_schema = a.pk_table_schema AND s.table_name = a.pk_table_name
WHERE a.fk_columns = 2 AND a.pk_columns = 2 AND a.ordinal_position = 1 AND b.ordinal_position > 1
