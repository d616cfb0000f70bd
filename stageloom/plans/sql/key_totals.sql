-- Totals of the resolved keys.
-- uses: primary_keys, foreign_keys, collapsed_foreign_keys
SELECT count(DISTINCT t) AS total_tables, count(DISTINCT t) FILTER (pk_columns = 1) AS one_pk_column,
       count(DISTINCT t) FILTER (pk_columns = 2) AS two_pk_columns,
       count(DISTINCT t) FILTER (pk_columns > 2) AS more_pk_columns, count(*) AS total_columns,
       (SELECT count(*) FROM foreign_keys) AS fk_rows,
       (SELECT count(*) FROM foreign_keys WHERE fk_columns = 2) AS two_column_fk_rows,
       (SELECT count(*) FROM collapsed_foreign_keys) AS collapsed_fk_rows
FROM (SELECT [table_schema, table_name] AS t, pk_columns FROM primary_keys)
