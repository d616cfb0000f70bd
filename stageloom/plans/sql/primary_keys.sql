-- Declared primary keys resolved to warehouse columns.
-- uses: constraint_columns, chosen_primary_constraints, table_map
WITH parts AS (
    FROM constraint_columns JOIN chosen_primary_constraints USING (constraint_schema, constraint_name)
    WHERE column_name IS NOT NULL
), keys AS (
    SELECT table_schema, table_name, list(column_name ORDER BY ordinal_position) AS names
    FROM parts GROUP BY ALL
), sharing AS (
    SELECT table_schema, column_name, count(DISTINCT table_name) AS pk_tables FROM parts GROUP BY ALL
)
SELECT table_schema, table_name, ordinal_position, constraint_name, column_name,
       if(column_name = 'ID' OR (ends_with(column_name, '_BW') AND len(names) = 1),
          new_table_name || '_ID', parts.new_column_name) AS new_column_name,
       names[1] AS key_part_1, names[-1] AS key_part_2, array_to_string(names, ',') AS pk_column_names,
       len(names) AS pk_columns, pk_tables
FROM parts
JOIN keys USING (table_schema, table_name)
JOIN sharing USING (table_schema, column_name)
JOIN table_map USING (table_schema, table_name)
