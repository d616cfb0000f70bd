-- Tables that pairing drops, with the reason.
-- uses: table_candidates
SELECT 'warehouse' AS side, table_schema, table_name, 'out_of_scope' AS reason
FROM wh_tables
ANTI JOIN (FROM table_candidates WHERE side = 'warehouse') USING (table_schema, table_name)
UNION ALL
SELECT a.side, a.table_schema, a.table_name, if(b.side IS NULL, 'no_partner', 'ambiguous')
FROM table_candidates a
LEFT JOIN table_candidates b ON b.match_key = a.match_key AND b.side <> a.side AND b.place = 1
WHERE b.side IS NULL OR a.place > 1
