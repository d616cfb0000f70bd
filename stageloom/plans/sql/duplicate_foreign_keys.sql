-- Foreign key rows of columns that have several.
-- uses: foreign_keys
SELECT constraint_schema, constraint_name, ordinal_position, fk_table_schema, fk_table_name, fk_column_name,
       pk_table_schema, pk_table_name,
       count(*) OVER (PARTITION BY fk_table_schema, fk_table_name, fk_column_name) AS column_links,
       count(*) OVER (PARTITION BY fk_table_schema, fk_table_name, fk_column_name, pk_table_schema, pk_table_name)
           AS same_parent_links
FROM foreign_keys
QUALIFY column_links > 1
