WITH RECURSIVE al AS (SELECT string_split(line, chr(9)) AS f FROM author_lines),
an AS (SELECT TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) AS id, f[1] AS name FROM al
       WHERE len(f) >= 2 AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
         AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL),
cl AS (SELECT string_split(line, chr(9)) AS f FROM coauthor_lines),
ce AS (SELECT TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13)) AS BIGINT) AS src, TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) AS dst, TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13)) AS BIGINT) AS weight FROM cl
       WHERE len(f) >= 3 AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
         AND TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL),
v AS (SELECT id FROM an UNION SELECT src FROM ce UNION SELECT dst FROM ce),
e AS (SELECT src, dst, weight FROM ce WHERE weight >= 0),
sp(id, dist, path) USING KEY (id) AS (
  SELECT id, CAST(0 AS BIGINT), [id] FROM v WHERE id = 17
  UNION ALL
  SELECT e.dst, f.dist + e.weight, list_append(f.path, e.dst)
  FROM sp f JOIN e ON e.src = f.id LEFT JOIN recurring.sp cur ON cur.id = e.dst
  WHERE cur.id IS NULL OR f.dist + e.weight < cur.dist
  QUALIFY row_number() OVER (PARTITION BY e.dst ORDER BY f.dist + e.weight, f.path) = 1),
res AS (SELECT v.id, coalesce(CAST(sp.dist AS DOUBLE), CAST('Infinity' AS DOUBLE)) AS dist,
               coalesce(sp.path, CAST([] AS BIGINT[])) AS path
        FROM v LEFT JOIN sp ON sp.id = v.id)
SELECT id AS author_id, dist, path FROM res WHERE id IN (67123, 376)
