-- The staged order lines.
SELECT if(l_orderkey BETWEEN 0 AND 999999999999 AND l_linenumber >= 0,
          printf('%d%012d', l_linenumber, l_orderkey), NULL)::DECIMAL(24,0) AS line_item_id,
       l_orderkey AS order_id, l_partkey AS part_id, l_suppkey AS supplier_id, l_shipdate::DATE AS ship_date,
       l_linestatus AS line_status, l_returnflag AS return_flag, l_discount AS discount,
       l_extendedprice AS extended_price, l_linenumber AS line_number, l_quantity AS quantity, l_tax AS tax
FROM lineitem
