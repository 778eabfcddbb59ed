WITH cl AS (SELECT string_split(line, chr(9)) AS f FROM coauthor_lines),
ce AS (SELECT TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13)) AS BIGINT) AS src, TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) AS dst, TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13)) AS BIGINT) AS weight FROM cl
       WHERE len(f) >= 3 AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
         AND TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL)
SELECT src, dst, weight FROM ce
