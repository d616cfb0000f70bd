-- Foreign keys resolved by pairing the mapped columns of child and parent by rank.
-- uses: constraint_columns, referenced_indexes, table_key_summary
WITH ranked AS (
    SELECT c.* REPLACE (if(s.primary_key_name = c.column_name, s.new_primary_key_name, c.new_column_name)
                        AS new_column_name),
           row_number() OVER (PARTITION BY constraint_schema, constraint_name ORDER BY ordinal_position) AS place,
           count(*) OVER (PARTITION BY constraint_schema, constraint_name) AS width
    FROM constraint_columns c JOIN table_key_summary s USING (table_schema, table_name)
)
SELECT c.constraint_schema, c.constraint_name, c.place::INT AS pk_ordinal_position,
       c.table_schema AS fk_table_schema, c.table_name AS fk_table_name, c.column_name AS fk_column_name,
       c.new_column_name AS fk_new_column_name, p.constraint_name AS pk_constraint_name,
       p.table_schema AS pk_table_schema, p.table_name AS pk_table_name, p.column_name AS pk_column_name,
       p.new_column_name AS pk_new_column_name, p.width AS pk_total_columns
FROM ranked c
JOIN referenced_indexes r USING (constraint_schema, constraint_name)
JOIN ranked p
  ON p.constraint_schema = r.unique_constraint_schema AND p.constraint_name = r.pk_name AND p.place = c.place
WHERE c.constraint_type = 'FOREIGN KEY' AND r.index_count = 1 AND p.constraint_type IN ('PRIMARY KEY', 'UNIQUE')
