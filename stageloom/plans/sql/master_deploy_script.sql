-- The pieces of the deployment script for all schemas, with their byte offsets.
-- uses: view_scripts
WITH pieces AS (
    SELECT 0 AS piece_number,
           concat_ws(chr(10), '-- ' || repeat('=', 64), '-- Master View Deployment Script',
                     '-- Total Views: ' || count(*), '-- ' || repeat('=', 64), '', '') AS piece_text
    FROM view_scripts
    UNION ALL
    SELECT row_number() OVER (ORDER BY table_schema, new_table_name, table_name) AS n,
           printf(E'-- Schema: %s | Table: %s\n%s%s', table_schema, new_table_name, ddl_script,
                  if(n < count(*) OVER (), chr(10), ''))
    FROM view_scripts
)
SELECT piece_number,
       (sum(strlen(piece_text)) OVER (ORDER BY piece_number) - strlen(piece_text))::BIGINT AS start_byte,
       piece_text
FROM pieces
