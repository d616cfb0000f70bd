-- Every table with each other table that it reaches, and the fewest links between them.
-- uses: table_links
WITH RECURSIVE paths(child, parent, hops) USING KEY (child, parent) AS (
    SELECT child, parent, 1 FROM table_links
    UNION ALL
    SELECT DISTINCT p.child, l.parent, p.hops + 1
    FROM paths p JOIN table_links l ON l.child = p.parent
    ANTI JOIN recurring.paths seen ON seen.child = p.child AND seen.parent = l.parent
)
FROM paths WHERE child <> parent
