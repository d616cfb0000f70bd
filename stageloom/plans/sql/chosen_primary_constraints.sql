-- The one primary key constraint that counts for each source table.
SELECT constraint_schema, constraint_name
FROM src_constraints
WHERE constraint_type = 'PRIMARY KEY'
QUALIFY row_number() OVER (PARTITION BY table_schema, table_name
                           ORDER BY constraint_schema, constraint_name) = 1
