-- Midnight and other values per raw timestamp column.
-- uses: timestamp_values
SELECT 'LIVEDB_DBO' AS table_schema, table_name, column_name, count(has_time) AS total_rows,
       count(*) FILTER (NOT has_time) AS date_only_count, count(*) FILTER (has_time) AS has_time_count,
       has_time_count = 0 AS is_date_only
FROM timestamp_values
GROUP BY table_name, column_name
