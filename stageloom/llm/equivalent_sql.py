"""DuckDB reference queries that tests compare with selected corpus jobs. They read views named after input tables."""

URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(rules.host) DESC) = 1
"""

BASE_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' end')) AS token
    FROM documents
), folds AS (
    -- CRC-32, bit by bit over the digits of the id.
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, incoming: xor(crc >> 1, 3988292384 * (xor(crc, incoming) & 1)), 4294967295
    )) % 5 = 1 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
