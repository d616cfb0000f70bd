-- The wave in which each table can be loaded after all of its parents.
-- uses: table_map, table_links, table_paths, foreign_key_cycles
WITH RECURSIVE circular AS (
    SELECT [table_schema, table_name] AS node FROM foreign_key_cycles
), stuck AS (
    SELECT child AS node FROM table_paths JOIN circular ON node = parent
), walks(node, steps) AS (
    SELECT [table_schema, table_name] AS node, 0 FROM table_map WHERE node NOT IN (FROM stuck)
    UNION
    SELECT child, steps + 1 FROM walks JOIN table_links ON parent = node WHERE child NOT IN (FROM stuck)
)
SELECT table_schema, table_name,
       (SELECT count(*) FROM table_links WHERE child = [table_schema, table_name]) AS parent_count,
       (SELECT max(steps) FROM walks WHERE node = [table_schema, table_name]) AS wave,
       [table_schema, table_name] IN (FROM stuck) AS blocked
FROM table_map
