-- Staged names that a table has more than once.
-- uses: column_plan
SELECT table_schema, table_name, new_column_name, count(*) AS name_count,
       string_agg(column_name || ':' || origin, ',' ORDER BY column_name || ':' || origin) AS sources
FROM column_plan
GROUP BY ALL
HAVING count(*) > 1
