-- Every row version of one to eight bytes with its number.
-- uses: raw_versions
SELECT DISTINCT row_version, TRY_CAST('0x' || hex(row_version) AS UBIGINT)::DECIMAL(20,0) AS version_number
FROM raw_versions
WHERE octet_length(row_version) BETWEEN 1 AND 8
