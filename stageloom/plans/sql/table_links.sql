-- Each child table with each of its parent tables once; links to itself are left out.
-- uses: foreign_keys
SELECT DISTINCT [fk_table_schema, fk_table_name] AS child, [pk_table_schema, pk_table_name] AS parent
FROM foreign_keys
WHERE child <> parent
