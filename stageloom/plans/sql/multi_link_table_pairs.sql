-- Child and parent tables joined by several one-column foreign keys.
-- uses: foreign_keys
SELECT fk_table_schema, fk_table_name, pk_table_schema, pk_table_name, count(*) AS link_count,
       string_agg(DISTINCT fk_column_name, ',' ORDER BY fk_column_name) AS child_columns
FROM foreign_keys
WHERE pk_columns = 1
GROUP BY ALL
HAVING count(*) > 1
