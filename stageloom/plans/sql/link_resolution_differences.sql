-- Foreign key columns whose parent depends on how they are resolved.
-- uses: foreign_keys, secondary_keys
SELECT constraint_schema, constraint_name, fk_table_schema, fk_table_name, fk_column_name,
       min(p.pk_table_schema || '.' || p.pk_table_name || '.' || p.pk_column_name) AS parent_by_position,
       min(r.pk_table_schema || '.' || r.pk_table_name || '.' || r.pk_column_name) AS parent_by_rank
FROM foreign_keys p
FULL JOIN secondary_keys r USING (constraint_schema, constraint_name, fk_table_schema, fk_table_name, fk_column_name)
GROUP BY ALL
HAVING parent_by_position IS DISTINCT FROM parent_by_rank
