-- The load id of each paired table as text, number and time.
-- uses: table_map, column_map
SELECT * FROM (
    SELECT table_schema, table_name, column_name,
           unnest(['_DLT_LOAD_ID', '_DLT_LOAD_ID_NUM', '_DLT_LOAD_ID_AT']) AS new_column_name,
           unnest([c.data_type, 'TEXT', 'TEXT']) AS data_type,
           unnest([c.data_type, 'NUMBER(18,7)', 'NUMBER(18,7)::TIMESTAMP_NTZ(9)']) AS new_column_type
    FROM wh_columns c JOIN table_map USING (table_schema, table_name)
    WHERE column_name = '_DLT_LOAD_ID'
) ANTI JOIN column_map USING (table_schema, table_name, new_column_name)
