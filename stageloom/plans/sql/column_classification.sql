-- Category and position of every staged column.
-- uses: column_plan, table_key_summary, foreign_keys, collapsed_foreign_keys
WITH linked(table_schema, table_name, new_column_name, is_fk) AS (
    SELECT fk_table_schema, fk_table_name, fk_new_column_name, 1 FROM foreign_keys
    UNION
    SELECT fk_table_schema, fk_table_name, fk_new_column_name, 1 FROM collapsed_foreign_keys
), sorted AS (
    SELECT table_schema, table_name, column_name, origin, new_column_name,
           if(new_column_name = new_primary_key_name, 1, 0) AS is_pk, coalesce(linked.is_fk, 0) AS is_fk,
           CASE WHEN new_column_name[1] = '_' THEN 8
                WHEN is_pk = 1 THEN 1
                WHEN linked.is_fk = 1 THEN 2
                WHEN new_primary_key_name IS NOT NULL AND ends_with(new_column_name, '_ID')
                     AND (data_type IS NULL OR data_type IN ('NUMBER', 'NUMERIC', 'INTEGER')) THEN 3
                WHEN list_has_any([data_type, new_column_type], ['DATE', 'TIMESTAMP_NTZ']) THEN 4
                WHEN data_type = 'BOOLEAN' THEN 5
                WHEN data_type IN ('TEXT', 'VARCHAR') THEN 6
                WHEN data_type IN ('NUMBER', 'NUMERIC', 'INTEGER', 'FLOAT', 'DECIMAL') THEN 7
                ELSE 9 END AS column_category
    FROM column_plan
    JOIN table_key_summary USING (table_schema, table_name)
    LEFT JOIN linked USING (table_schema, table_name, new_column_name)
)
SELECT table_schema, table_name,
       row_number() OVER (PARTITION BY table_schema, table_name
                          ORDER BY column_category, new_column_name, column_name, origin)::INT AS column_order,
       column_name, origin, new_column_name, is_pk, is_fk, column_category
FROM sorted
