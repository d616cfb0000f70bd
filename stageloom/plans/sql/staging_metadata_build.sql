-- The row count of each working table.
-- uses: table_map, column_map, timestamp_profile, primary_keys, table_key_summary, surrogate_key_rows
-- uses: unique_indexes, foreign_keys, collapsed_foreign_keys, column_plan, column_classification
SELECT 'table_map' AS working_table, count(*) AS row_count FROM table_map
UNION ALL SELECT 'column_map', count(*) FROM column_map
UNION ALL SELECT 'timestamp_profile', count(*) FROM timestamp_profile
UNION ALL SELECT 'primary_keys', count(*) FROM primary_keys
UNION ALL SELECT 'table_key_summary', count(*) FROM table_key_summary
UNION ALL SELECT 'surrogate_key_rows', count(*) FROM surrogate_key_rows
UNION ALL SELECT 'unique_indexes', count(*) FROM unique_indexes
UNION ALL SELECT 'foreign_keys', count(*) FROM foreign_keys
UNION ALL SELECT 'collapsed_foreign_keys', count(*) FROM collapsed_foreign_keys
UNION ALL SELECT 'column_plan', count(*) FROM column_plan
UNION ALL SELECT 'column_classification', count(*) FROM column_classification
