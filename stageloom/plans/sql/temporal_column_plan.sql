-- Type and name of each date or timestamp column, and the companion dates.
-- uses: column_map, timestamp_profile
WITH typed AS (
    SELECT table_schema, table_name, column_name, data_type,
           CASE WHEN data_type IN ('DATE', 'TIMESTAMP_TZ') THEN list_reduce(
               ['_RANGE_$', '_ON_$', '_AT_$', '^_', '_$'], lambda text, part: replace(text, part, ''),
               replace('^_' || new_column_name || '_$', '_DATE_', '_')) END AS base,
           CASE WHEN contains(column_name, 'BIRTH') OR is_date_only THEN 'DATE'
                WHEN data_type = 'TIMESTAMP_TZ' THEN 'TIMESTAMP_NTZ' END AS new_type
    FROM column_map LEFT JOIN timestamp_profile USING (table_schema, table_name, column_name)
    WHERE data_type IN ('DATE', 'TIMESTAMP_TZ') OR contains(column_name, 'BIRTH')
)
SELECT table_schema, table_name, column_name, 'source' AS origin, base AS base_column_name,
       new_type AS new_column_type,
       CASE WHEN data_type = 'DATE' OR new_type = 'DATE' THEN base || '_DATE'
            WHEN regexp_matches(base, '_(FROM|UNTIL|TO)$') THEN base
            ELSE base || '_AT' END AS new_column_name
FROM typed
UNION ALL
SELECT table_schema, table_name, column_name, 'date', base, 'DATE', base || '_DATE'
FROM typed WHERE new_type = 'TIMESTAMP_NTZ'
