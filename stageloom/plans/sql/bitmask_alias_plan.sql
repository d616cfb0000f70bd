-- An id-like alias for each bit-mask column, except in tables with a two-column key.
-- uses: column_map, primary_keys
SELECT table_schema, table_name, column_name, replace(column_name, '_BW', '') AS base_column_name,
       replace(column_name, '_BW', '_ID') AS new_column_name, data_type
FROM column_map ANTI JOIN (FROM primary_keys WHERE pk_columns = 2) USING (table_schema, table_name)
WHERE ends_with(column_name, '_BW')
