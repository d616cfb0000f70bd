-- The keys that refer, through any number of others, to a key that does not exist.
-- uses: raw_references, raw_versions
WITH RECURSIVE held(table_name, key_text, depth) USING KEY (table_name, key_text) AS (
    SELECT DISTINCT r.table_name, r.key_text, 0
    FROM raw_references r ANTI JOIN raw_versions p ON p.table_name = parent_table AND p.key_text = parent_key
    WHERE parent_key IS NOT NULL
    UNION ALL
    SELECT DISTINCT r.table_name, r.key_text, h.depth + 1
    FROM held h JOIN raw_references r ON parent_table = h.table_name AND parent_key = h.key_text
    ANTI JOIN recurring.held seen ON seen.table_name = r.table_name AND seen.key_text = r.key_text
)
FROM held
