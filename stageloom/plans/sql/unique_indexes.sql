-- Unique indexes of paired tables, with the name of their table's primary key.
-- uses: index_csv_ingest, table_map
WITH latest AS (
    FROM index_csv_ingest WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY table_schema, table_name, index_name)
)
SELECT i.table_schema, i.table_name, index_name, is_unique, is_primary_key, type_desc,
       coalesce(min(index_name) FILTER (is_primary_key) OVER (PARTITION BY i.table_schema, i.table_name),
                i.pk_name) AS pk_name
FROM latest i
JOIN table_map t ON t.ms_table_schema = i.table_schema AND t.ms_table_name = i.table_name
WHERE NOT regexp_matches(i.table_name, '^(_|zKill|sys)') AND (is_unique OR is_primary_key) IS NOT FALSE
