-- What table names have before and after the stem of their key.
-- uses: primary_keys, table_map
WITH stems AS (
    SELECT table_name, column_name[:-4] AS stem, string_split(table_name, stem) AS around,
           new_table_name || '_ID' = new_column_name AS handled
    FROM primary_keys JOIN table_map USING (table_schema, table_name)
    WHERE pk_columns = 1 AND ends_with(column_name, '_ID') AND length(column_name) > 3
)
SELECT around[1] AS prefix, table_name[length(around[1] || stem) + 1:] AS suffix, count(*) AS table_count,
       count(*) FILTER (handled) AS handled_count, min(table_name) FILTER (NOT handled) AS example_table
FROM stems
WHERE len(around) > 1 AND stem <> table_name
GROUP BY ALL
