-- Each schema's view scripts as one deployment text.
-- uses: view_scripts
SELECT table_schema, count(*) AS view_count,
       concat_ws(chr(10), '-- ' || repeat('=', 70), '-- Combined View Deployment Script for ' || table_schema,
                 '-- Total Views: ' || count(*), '-- ' || repeat('=', 70), '',
                 string_agg(ddl_script, chr(10) ORDER BY new_table_name, table_name)) AS combined_script
FROM view_scripts
GROUP BY table_schema
