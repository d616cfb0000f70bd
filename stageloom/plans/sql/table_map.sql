-- Warehouse tables paired with their source tables.
-- uses: table_candidates, table_name_rules
SELECT w.table_schema, w.table_name, s.table_schema AS ms_table_schema, s.table_name AS ms_table_name,
       n.new_table_name
FROM table_candidates w
JOIN table_candidates s ON s.match_key = w.match_key AND s.side = 'source' AND s.place = 1
JOIN table_name_rules n ON n.table_schema = w.table_schema AND n.table_name = w.table_name
WHERE w.side = 'warehouse' AND w.place = 1
