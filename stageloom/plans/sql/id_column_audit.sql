-- Id-like staged columns, and whether any key knows them.
-- uses: column_classification, table_key_summary, primary_keys
SELECT table_schema, table_name, column_order, new_column_name,
       (SELECT count(*) FROM table_key_summary WHERE new_primary_key_name = c.new_column_name) AS key_tables,
       EXISTS (FROM table_key_summary WHERE new_primary_key_name = c.new_column_name) AS known_as_key,
       is_pk + is_fk = 0 AND [table_schema, table_name, column_name] NOT IN (
           SELECT [table_schema, table_name, column_name] FROM primary_keys) AS undeclared
FROM column_classification c
WHERE new_column_name[1] <> '_' AND ends_with(new_column_name, 'ID') AND length(new_column_name) > 2
