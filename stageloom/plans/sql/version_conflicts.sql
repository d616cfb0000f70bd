-- Versions of a key with more than one content.
-- uses: raw_versions
SELECT table_name, key_text, hex(row_version) AS version_hex, count(DISTINCT content) AS variants,
       count(*) AS row_count
FROM raw_versions
WHERE row_version IS NOT NULL
GROUP BY ALL
HAVING variants > 1
