-- Repeats of the raw tables' keys, which are never null.
-- uses: raw_versions, primary_keys
SELECT table_name, pk_column_names, sum(n)::BIGINT AS row_count, 0::BIGINT AS null_key_rows,
       count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys, max(n) AS largest_key_rows,
       max(n) = 1 AS passed
FROM (SELECT table_name, key_text, count(*) AS n FROM raw_versions GROUP BY ALL)
JOIN (SELECT DISTINCT table_name, pk_column_names FROM primary_keys WHERE table_schema = 'LIVEDB_DBO')
    USING (table_name)
GROUP BY table_name, pk_column_names
