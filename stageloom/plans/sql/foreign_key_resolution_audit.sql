-- What became of each declared foreign key.
-- uses: constraint_columns, foreign_keys, direct_foreign_keys, referenced_indexes, table_map
WITH counted AS (
    SELECT DISTINCT constraint_schema, constraint_name, table_schema AS ms_table_schema, table_name AS ms_table_name,
           (SELECT count(*) FROM constraint_columns x
            WHERE x.constraint_schema = c.constraint_schema AND x.constraint_name = c.constraint_name) AS declared,
           (SELECT count(*) FROM foreign_keys x
            WHERE x.constraint_schema = c.constraint_schema AND x.constraint_name = c.constraint_name) AS resolved,
           (SELECT count(DISTINCT ordinal_position) FROM direct_foreign_keys x
            WHERE x.constraint_schema = c.constraint_schema AND x.constraint_name = c.constraint_name) AS direct
    FROM src_constraints c
    WHERE constraint_type = 'FOREIGN KEY'
)
SELECT constraint_schema, constraint_name,
       CASE WHEN t.table_name IS NULL THEN 'child_unmapped'
            WHEN unique_constraint_schema || unique_constraint_name IS NULL THEN 'no_reference'
            WHEN index_count = 0 THEN 'no_index'
            WHEN index_count > 1 THEN 'ambiguous_index'
            WHEN resolved = 0 OR resolved < declared THEN 'incomplete'
            WHEN direct = 0 THEN 'redirected'
            ELSE 'direct' END AS status,
       declared AS declared_columns, resolved AS resolved_columns, direct AS direct_columns
FROM counted
LEFT JOIN table_map t USING (ms_table_schema, ms_table_name)
LEFT JOIN referenced_indexes USING (constraint_schema, constraint_name)
