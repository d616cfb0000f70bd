-- Binary row versions under their technical names, and their numeric twins.
-- uses: column_map
WITH versions AS (
    SELECT table_schema, table_name, column_name,
           if(column_name = 'TIME_STAMP', '_ROW_ITERATION', '_' || column_name) AS new_name
    FROM column_map
    WHERE data_type = 'BINARY' AND (column_name = 'TIME_STAMP' OR ends_with(column_name, 'ROW_ITERATION'))
)
SELECT table_schema, table_name, column_name, 'source' AS origin, new_name AS new_column_name,
       'BINARY' AS data_type, NULL::VARCHAR AS new_column_expression
FROM versions
UNION ALL
SELECT table_schema, table_name, column_name, 'version', new_name || '_NUM', 'NUMBER',
       'TO_NUMBER(TO_VARCHAR(' || column_name || '), ''XXXXXXXXXXXXXXXX'')'
FROM versions
