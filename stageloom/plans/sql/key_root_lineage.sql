-- The nearest column at which each foreign key column's key starts.
-- uses: foreign_keys, primary_keys
WITH RECURSIVE steps AS (
    SELECT DISTINCT [fk_table_schema, fk_table_name, fk_column_name] AS child,
           [pk_table_schema, pk_table_name, pk_column_name] AS parent
    FROM foreign_keys WHERE child <> parent
), paths(child, parent, hops) USING KEY (child, parent) AS (
    SELECT child, parent, 1 FROM steps
    UNION ALL
    SELECT DISTINCT p.child, s.parent, p.hops + 1
    FROM paths p JOIN steps s ON s.child = p.parent
    ANTI JOIN recurring.paths seen ON seen.child = p.child AND seen.parent = s.parent
), nearest AS (
    FROM paths WHERE parent NOT IN (SELECT child FROM steps)
    QUALIFY row_number() OVER (PARTITION BY child ORDER BY hops, parent) = 1
)
SELECT child[1] AS table_schema, child[2] AS table_name, child[3] AS column_name, parent[1] AS root_schema,
       parent[2] AS root_table, parent[3] AS root_column, hops,
       (SELECT min(k.new_column_name) FROM primary_keys k
        WHERE [k.table_schema, k.table_name, k.column_name] = parent) AS root_key_name
FROM (SELECT DISTINCT child FROM steps) LEFT JOIN nearest USING (child)
