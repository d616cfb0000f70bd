-- All links of the tables that have a bit-mask link.
-- uses: foreign_keys, column_plan
SELECT constraint_schema, constraint_name, ordinal_position, fk_table_name, fk_column_name, fk_new_column_name,
       pk_table_name, ends_with(fk_column_name, '_BW') AS is_bitmask,
       [fk_table_schema, fk_table_name, fk_column_name, fk_new_column_name] IN (
           SELECT [table_schema, table_name, column_name, new_column_name] FROM column_plan) AS has_staged_column
FROM foreign_keys
QUALIFY bool_or(ends_with(fk_column_name, '_BW')) OVER (PARTITION BY fk_table_schema, fk_table_name)
