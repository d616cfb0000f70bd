-- Nulls, repeats and orphans of the keys declared for the plain tables.
WITH keys(table_name, key_columns, key_text, parent_table) AS (
    SELECT 'region', 'r_regionkey', r_regionkey::VARCHAR, NULL FROM region
    UNION ALL SELECT 'nation', 'n_nationkey', n_nationkey::VARCHAR, NULL FROM nation
    UNION ALL SELECT 'customer', 'c_custkey', c_custkey::VARCHAR, NULL FROM customer
    UNION ALL SELECT 'supplier', 's_suppkey', s_suppkey::VARCHAR, NULL FROM supplier
    UNION ALL SELECT 'part', 'p_partkey', p_partkey::VARCHAR, NULL FROM part
    UNION ALL SELECT 'orders', 'o_orderkey', o_orderkey::VARCHAR, NULL FROM orders
    UNION ALL SELECT 'lineitem', 'l_orderkey,l_linenumber', l_orderkey || ',' || l_linenumber, NULL FROM lineitem
    UNION ALL SELECT 'events', 'event_id', event_id::VARCHAR, NULL FROM events
    UNION ALL SELECT 'nation', 'n_regionkey', n_regionkey::VARCHAR, 'region' FROM nation
    UNION ALL SELECT 'customer', 'c_nationkey', c_nationkey::VARCHAR, 'nation' FROM customer
    UNION ALL SELECT 'supplier', 's_nationkey', s_nationkey::VARCHAR, 'nation' FROM supplier
    UNION ALL SELECT 'orders', 'o_custkey', o_custkey::VARCHAR, 'customer' FROM orders
    UNION ALL SELECT 'events', 'user_id', user_id::VARCHAR, 'customer' FROM events
    UNION ALL SELECT 'lineitem', 'l_orderkey', l_orderkey::VARCHAR, 'orders' FROM lineitem
    UNION ALL SELECT 'lineitem', 'l_partkey', l_partkey::VARCHAR, 'part' FROM lineitem
    UNION ALL SELECT 'lineitem', 'l_suppkey', l_suppkey::VARCHAR, 'supplier' FROM lineitem
), copies AS (
    SELECT table_name, key_text, count(*) AS n FROM keys WHERE parent_table IS NULL GROUP BY ALL
)
SELECT k.table_name, if(parent_table IS NULL, 'primary', 'foreign') AS kind, key_columns, count(*) AS row_count,
       count(*) - count(k.key_text) AS null_rows, count(DISTINCT k.key_text) AS distinct_keys,
       count(k.key_text) FILTER (if(parent_table IS NULL, n > 1, n IS NULL)) AS bad_rows
FROM keys k LEFT JOIN copies c ON c.table_name = coalesce(parent_table, k.table_name) AND c.key_text = k.key_text
GROUP BY ALL
