WITH fl AS (SELECT regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM follower_lines
        WHERE line <> '' AND NOT starts_with(line, '#')),
fe AS (SELECT TRY_CAST(t[1] AS BIGINT) AS src, TRY_CAST(t[2] AS BIGINT) AS dst FROM fl
        WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
          AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL),
ul AS (SELECT string_split(line, ',') AS f FROM user_lines),
users AS (SELECT TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) AS id, f[2] AS name FROM ul
          WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' ' || chr(9)), '[+-]?[0-9]+')
            AND TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) IS NOT NULL),
t AS (SELECT src AS id FROM fe UNION ALL SELECT dst FROM fe WHERE dst <> src)
SELECT id AS user_id, count(*) AS edges FROM t WHERE id NOT IN (SELECT id FROM users) GROUP BY id
