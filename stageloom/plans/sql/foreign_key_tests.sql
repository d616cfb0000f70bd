-- Orphans of the resolved foreign keys between the raw tables.
-- uses: raw_references, raw_versions, foreign_keys
WITH declared AS (
    SELECT constraint_schema, constraint_name, fk_table_name, pk_table_name,
           string_agg(fk_column_name, ',' ORDER BY ordinal_position) AS column_names
    FROM foreign_keys WHERE fk_table_schema = 'LIVEDB_DBO' AND pk_table_schema = 'LIVEDB_DBO'
    GROUP BY ALL
), tested AS (
    SELECT r.*, parent_key IS NOT NULL AND p.key_text IS NULL AS is_orphan
    FROM raw_references r
    LEFT JOIN (SELECT DISTINCT table_name, key_text FROM raw_versions) p
      ON p.table_name = parent_table AND p.key_text = parent_key
)
SELECT constraint_schema, constraint_name, fk_table_name, pk_table_name, count(*) AS child_rows,
       count(*) - count(parent_key) AS null_rows, count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT parent_key) FILTER (is_orphan) AS orphan_keys, NOT bool_or(is_orphan) AS passed
FROM declared d
JOIN tested t ON table_name = fk_table_name AND parent_table = pk_table_name AND t.column_names = d.column_names
GROUP BY ALL
