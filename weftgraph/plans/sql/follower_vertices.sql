WITH fl AS (SELECT regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM follower_lines
        WHERE line <> '' AND NOT starts_with(line, '#')),
fe AS (SELECT TRY_CAST(t[1] AS BIGINT) AS src, TRY_CAST(t[2] AS BIGINT) AS dst FROM fl
        WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
          AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL),
fv AS (SELECT src AS id FROM fe UNION SELECT dst FROM fe)
SELECT id AS user_id, CAST(1 AS INTEGER) AS attr FROM fv
