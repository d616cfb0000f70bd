-- Columns that pairing drops, with the nearest unpaired name on the other side.
-- uses: column_candidates
WITH dropped AS (
    SELECT a.*, if(b.side IS NULL, 'no_partner', 'ambiguous') AS reason
    FROM column_candidates a
    LEFT JOIN column_candidates b
      ON b.table_schema = a.table_schema AND b.table_name = a.table_name
     AND b.match_key = a.match_key AND b.side <> a.side AND b.place = 1
    WHERE (b.side IS NULL OR a.place > 1)
      AND NOT (a.side = 'warehouse' AND starts_with(a.column_name, '_DLT_'))
), pairs AS (
    -- DuckDB measures edit distance in bytes, so each pair is first recoded to one byte per letter.
    SELECT a.table_schema, a.table_name, a.side, a.column_name, a.reason, b.column_name AS closest_name,
           array_to_string(list_distinct(string_split(a.match_key || b.match_key, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
           levenshtein(translate(a.match_key, letters, bytes),
                       translate(b.match_key, letters, bytes))::INT AS edit_distance
    FROM dropped a
    LEFT JOIN dropped b
      ON b.table_schema = a.table_schema AND b.table_name = a.table_name AND b.side <> a.side
     AND b.reason = a.reason AND b.reason = 'no_partner'
)
SELECT table_schema, table_name, side, column_name, reason, closest_name, edit_distance
FROM pairs
QUALIFY row_number() OVER (PARTITION BY table_schema, table_name, side, column_name
                           ORDER BY edit_distance, closest_name) = 1
