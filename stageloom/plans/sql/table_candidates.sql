-- Tables of both catalogs that may be paired, ranked among those of their side with the same key.
SELECT *, row_number() OVER (PARTITION BY side, match_key ORDER BY table_schema, table_name) AS place
FROM (
    SELECT 'warehouse' AS side, table_schema, table_name,
           replace(replace(table_schema || '.' || table_name, '_', ''), 'LIVEDB', '') AS match_key
    FROM wh_tables
    WHERE table_type = 'BASE TABLE' AND starts_with(table_schema, 'LIVEDB_')
      AND substr(table_name, 2, 3) <> 'DLT'
    UNION
    SELECT 'source', table_schema, table_name,
           upper(replace(replace(table_schema || '.' || table_name, '_', ''), 'ß', 'SS'))
    FROM src_tables
)
