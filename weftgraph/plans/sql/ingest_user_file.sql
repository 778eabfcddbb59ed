WITH ul AS (SELECT string_split(line, ',') AS f FROM user_lines),
users AS (SELECT TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) AS id, f[2] AS name FROM ul
          WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' ' || chr(9)), '[+-]?[0-9]+')
            AND TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) IS NOT NULL)
SELECT id AS user_id, name FROM users
