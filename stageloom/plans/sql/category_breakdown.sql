-- Staged columns and tables per category.
-- uses: view_select_items
SELECT category_name, count(*) AS column_count, count(DISTINCT (table_schema, table_name)) AS table_count
FROM view_select_items
GROUP BY ALL
