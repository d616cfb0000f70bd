-- Groups of tables that all reach each other.
-- uses: table_paths
SELECT child[1] AS table_schema, child[2] AS table_name, head[1] AS group_schema, head[2] AS group_table, group_size
FROM (
    SELECT a.child, least(a.child, min(a.parent)) AS head, count(*) + 1 AS group_size
    FROM table_paths a JOIN table_paths b ON b.child = a.parent AND b.parent = a.child
    GROUP BY a.child
)
