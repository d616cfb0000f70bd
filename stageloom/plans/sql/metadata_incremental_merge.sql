-- Mapped columns per table before and after the tables created from April 2025 on arrive.
-- uses: table_candidates, column_map
WITH old_tables AS (
    SELECT table_schema, table_name, match_key
    FROM table_candidates JOIN wh_tables USING (table_schema, table_name)
    WHERE side = 'warehouse' AND created < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY place = min(place) OVER (PARTITION BY match_key)
), old_state AS (
    SELECT t.table_schema, t.table_name, count(DISTINCT replace(w.column_name, '_', '')) AS n
    FROM old_tables t
    JOIN table_candidates s ON s.match_key = t.match_key AND s.side = 'source' AND s.place = 1
    JOIN wh_columns w ON w.table_schema = t.table_schema AND w.table_name = t.table_name
    JOIN src_columns c
      ON c.table_schema = s.table_schema AND c.table_name = s.table_name
     AND upper(replace(replace(c.column_name, '_', ''), 'ß', 'SS')) = replace(w.column_name, '_', '')
    GROUP BY ALL
), new_state AS (
    SELECT table_schema, table_name, count(*) AS n FROM column_map GROUP BY ALL
)
SELECT table_schema, table_name,
       CASE WHEN o.n IS NULL THEN 'inserted' WHEN n.n IS NULL THEN 'deleted' ELSE 'kept' END AS action,
       coalesce(o.n, 0) AS columns_before, coalesce(n.n, 0) AS columns_after
FROM old_state o FULL JOIN new_state n USING (table_schema, table_name)
