-- Every staged column: source columns, then each kind of added column.
-- uses: column_map, temporal_column_plan, row_version_column_plan, load_id_column_plan
-- uses: bitmask_alias_plan, table_key_summary, collapsed_foreign_keys
WITH base AS (
    SELECT table_schema, table_name, column_name, 'source' AS origin,
           CASE WHEN column_name = s.primary_key_name THEN s.new_primary_key_name
                WHEN v.origin IS NOT NULL THEN v.new_column_name
                WHEN t.origin IS NOT NULL THEN coalesce(t.new_column_name, column_name)
                ELSE m.new_column_name END AS new_column_name,
           m.data_type,
           if(coalesce(v.new_column_name, t.new_column_name) IS NULL, NULL, t.new_column_type) AS new_column_type,
           NULL::VARCHAR AS new_column_expression
    FROM column_map m
    JOIN table_key_summary s USING (table_schema, table_name)
    LEFT JOIN (FROM temporal_column_plan WHERE origin = 'source') t USING (table_schema, table_name, column_name)
    LEFT JOIN (FROM row_version_column_plan WHERE origin = 'source') v USING (table_schema, table_name, column_name)
    UNION ALL BY NAME
    SELECT t.* EXCLUDE (base_column_name), m.data_type
    FROM temporal_column_plan t JOIN column_map m USING (table_schema, table_name, column_name)
    WHERE origin = 'date'
    UNION ALL BY NAME
    FROM row_version_column_plan WHERE origin = 'version'
    UNION ALL BY NAME
    SELECT *, 'load' AS origin FROM load_id_column_plan
), with_aliases AS (
    FROM base
    UNION ALL BY NAME
    SELECT * EXCLUDE (base_column_name), 'alias' AS origin
    FROM bitmask_alias_plan ANTI JOIN base USING (table_schema, table_name, new_column_name)
    QUALIFY row_number() OVER (PARTITION BY table_schema, table_name, new_column_name ORDER BY column_name) = 1
), with_keys AS (
    FROM with_aliases
    UNION ALL BY NAME
    FROM (
        SELECT table_schema, table_name, new_primary_key_name AS column_name, 'key' AS origin,
               new_primary_key_name AS new_column_name, new_primary_key_expression AS new_column_expression
        FROM table_key_summary WHERE new_primary_key_expression IS NOT NULL
    ) ANTI JOIN with_aliases USING (table_schema, table_name, new_column_name)
)
FROM with_keys
UNION ALL BY NAME
FROM (
    SELECT fk_table_schema AS table_schema, fk_table_name AS table_name, fk_new_column_name AS column_name,
           'link' AS origin, fk_new_column_name AS new_column_name, fk_expression AS new_column_expression
    FROM collapsed_foreign_keys
    QUALIFY row_number() OVER (PARTITION BY fk_table_schema, fk_table_name, fk_new_column_name
                               ORDER BY constraint_schema, constraint_name) = 1
) ANTI JOIN with_keys USING (table_schema, table_name, new_column_name)
