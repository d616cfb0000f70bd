-- Columns of both sides of each paired table, ranked among those of their side with the same key.
-- uses: table_map
SELECT *, row_number() OVER (PARTITION BY table_schema, table_name, side, match_key
                             ORDER BY column_name) AS place
FROM (
    SELECT table_schema, table_name, 'warehouse' AS side, column_name,
           replace(column_name, '_', '') AS match_key
    FROM wh_columns JOIN table_map USING (table_schema, table_name)
    UNION
    SELECT t.table_schema, t.table_name, 'source', c.column_name,
           upper(replace(replace(c.column_name, '_', ''), 'ß', 'SS'))
    FROM src_columns c
    JOIN table_map t ON t.ms_table_schema = c.table_schema AND t.ms_table_name = c.table_name
)
