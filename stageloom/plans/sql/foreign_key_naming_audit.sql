-- Each one-column link's name beside its parent key's and the standard name.
-- uses: foreign_keys, table_map
SELECT constraint_schema, constraint_name, ordinal_position, fk_table_name, fk_new_column_name, pk_table_name,
       pk_new_column_name, new_table_name || '_ID' AS standard_name,
       CASE WHEN fk_new_column_name <> pk_new_column_name THEN 'differs'
            WHEN fk_new_column_name = standard_name THEN 'standard'
            ELSE 'equal_only' END AS verdict
FROM foreign_keys JOIN table_map ON table_schema = pk_table_schema AND table_name = pk_table_name
WHERE pk_columns = 1
