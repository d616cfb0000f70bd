-- What each load delivered to each raw table.
-- uses: raw_versions, decoded_load_ids, decoded_row_versions
SELECT table_name, _dlt_load_id, _dlt_load_id_at AS loaded_at, count(*) AS row_count,
       count(DISTINCT key_text) AS key_count, min(version_number) AS min_version, max(version_number) AS max_version
FROM raw_versions JOIN decoded_load_ids USING (_dlt_load_id) LEFT JOIN decoded_row_versions USING (row_version)
GROUP BY ALL
