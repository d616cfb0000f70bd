-- Views, distinct view names and mean script length per schema.
-- uses: view_inventory
SELECT table_schema, count(*) AS table_count, count(DISTINCT view_name) AS unique_table_count,
       avg(script_length) AS avg_script_length
FROM view_inventory
GROUP BY ALL
