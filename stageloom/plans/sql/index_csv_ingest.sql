-- The index export as typed rows, each with a status.
WITH split AS (
    SELECT line_id, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_formed,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''), 'NULL')
           ) AS f
    FROM src_index_lines WHERE line <> ''
), judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL THEN 'missing_name'
                WHEN lower(f[4]) NOT IN ('1', '0', 'true', 'false')
                  OR lower(f[5]) NOT IN ('1', '0', 'true', 'false') THEN 'bad_flag'
                ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS kept
    FROM split WHERE NOT (well_formed AND f[1] IS NOT DISTINCT FROM 'table_schema')
)
SELECT line_id, status, kept[1] AS table_schema, kept[2] AS table_name, kept[3] AS index_name,
       kept[4]::BOOLEAN AS is_unique, kept[5]::BOOLEAN AS is_primary_key, kept[6] AS type_desc,
       kept[7] AS pk_name
FROM judged
