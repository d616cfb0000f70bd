-- Each distinct rename of a source column.
-- uses: column_plan
SELECT column_name, new_column_name, count(DISTINCT (table_schema, table_name)) AS table_count,
       count(DISTINCT table_schema) AS schema_count
FROM column_plan
WHERE origin = 'source' AND column_name <> new_column_name
GROUP BY ALL
