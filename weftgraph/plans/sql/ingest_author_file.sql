WITH al AS (SELECT string_split(line, chr(9)) AS f FROM author_lines),
an AS (SELECT TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) AS id, f[1] AS name FROM al
       WHERE len(f) >= 2 AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
         AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL)
SELECT id AS author_id, name FROM an
