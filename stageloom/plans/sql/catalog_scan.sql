-- The columns of the raw and plain tables with their logical types.
SELECT upper(regexp_replace(table_name, '^raw_', '')) AS table_name, upper(column_name) AS column_name,
       ordinal_position::INT AS ordinal_position,
       CASE WHEN regexp_matches(data_type, 'INT|DECIMAL') THEN 'NUMBER'
            WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'FLOAT'
            WHEN data_type = 'VARCHAR' THEN 'TEXT'
            WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP_TZ'
            WHEN data_type = 'TIMESTAMP' THEN 'TIMESTAMP_NTZ'
            WHEN data_type = 'BLOB' THEN 'BINARY'
            WHEN data_type IN ('BOOLEAN', 'DATE') THEN data_type
            ELSE 'VARIANT' END AS data_type,
       CASE WHEN data_type LIKE 'DECIMAL%' THEN numeric_precision
            WHEN data_type = 'BIGINT' THEN 19
            WHEN data_type LIKE '%INT%' THEN 10 END::INT AS numeric_precision,
       if(regexp_matches(data_type, 'INT|DECIMAL'), numeric_scale, NULL)::INT AS numeric_scale
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_')
   OR table_name IN ('region', 'nation', 'customer', 'supplier', 'part', 'orders', 'lineitem', 'events')
