WITH RECURSIVE al AS (SELECT string_split(line, chr(9)) AS f FROM author_lines),
an AS (SELECT TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) AS id, f[1] AS name FROM al
       WHERE len(f) >= 2 AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
         AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL),
cl AS (SELECT string_split(line, chr(9)) AS f FROM coauthor_lines),
ce AS (SELECT TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13)) AS BIGINT) AS src, TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) AS dst, TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13)) AS BIGINT) AS weight FROM cl
       WHERE len(f) >= 3 AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+')
         AND TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13)) AS BIGINT) IS NOT NULL),
fv AS (SELECT id FROM an UNION SELECT src FROM ce UNION SELECT dst FROM ce),
t AS (SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS share FROM ce),
pr(i, id, rank) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM fv
  UNION ALL
  SELECT i + 1, id, 0.15 + 0.85 * sum(c) FROM (
    SELECT i, t.dst AS id, rank * share AS c FROM pr JOIN t ON t.src = pr.id
    UNION ALL SELECT i, id, 0 FROM pr) m
  WHERE i < 20 GROUP BY i, id),
r AS (SELECT id, rank FROM pr WHERE i = 20),
j AS (SELECT an.id AS author_id, an.name, r.rank FROM an JOIN r ON r.id = an.id)
SELECT CAST(row_number() OVER (ORDER BY rank DESC, author_id, name NULLS LAST) AS INTEGER) AS position, author_id, name, rank
FROM j WHERE rank > 0.5 * (SELECT max(rank) FROM j)
