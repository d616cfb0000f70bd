-- Groups of linked tables, not counting links into or out of the shared schema.
-- uses: table_map, table_links
WITH RECURSIVE steps AS (
    SELECT unnest([child, parent]) AS a, unnest([parent, child]) AS b
    FROM table_links WHERE (child[1] = 'LIVEDB_DBO') = (parent[1] = 'LIVEDB_DBO')
), areas(node, head) USING KEY (node) AS (
    SELECT [table_schema, table_name], [table_schema, table_name] FROM table_map
    UNION ALL
    SELECT s.b, min(changed.head)
    FROM areas changed JOIN steps s ON s.a = changed.node JOIN recurring.areas known ON known.node = s.b
    WHERE changed.head < known.head
    GROUP BY s.b
)
SELECT node[1] AS table_schema, node[2] AS table_name, head[1] AS area_schema, head[2] AS area_table,
       count(*) OVER (PARTITION BY head) AS area_size
FROM areas
