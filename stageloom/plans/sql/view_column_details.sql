-- Each view's columns with the raw column, types and text behind them.
-- uses: view_select_items, column_classification, column_plan, table_map
SELECT table_schema, table_name, 'STG_' || new_table_name AS view_name, column_order, category_name,
       new_column_name, origin, column_name, data_type, new_column_type, select_item
FROM view_select_items
JOIN column_classification USING (table_schema, table_name, column_order, new_column_name)
JOIN column_plan USING (table_schema, table_name, column_name, origin, new_column_name)
JOIN table_map USING (table_schema, table_name)
