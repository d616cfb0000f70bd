-- The script text of each view's columns, with category labels.
-- uses: column_classification, column_plan
SELECT table_schema, table_name, column_order, new_column_name,
       ['1_PRIMARY_KEY', '2_FOREIGN_KEY', '3_OTHER_ID', '4_DATE_TIMESTAMP', '5_BOOLEAN', '6_TEXT',
        '7_NUMERIC', '8_ROW_ITERATION_DLT', '9_OTHER'][column_category] AS category_name,
       if(body = new_column_name, body, body || ' AS ' || new_column_name) AS select_item
FROM (
    SELECT *, concat_ws('::', coalesce(new_column_expression, column_name), new_column_type) AS body
    FROM column_classification
    JOIN column_plan USING (table_schema, table_name, column_name, origin, new_column_name)
)
