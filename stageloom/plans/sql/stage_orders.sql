-- The staged orders.
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate::DATE AS order_date,
       o_orderpriority AS order_priority, o_orderstatus AS order_status, o_totalprice AS total_price
FROM orders
