WITH RECURSIVE fl AS (SELECT regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM follower_lines
        WHERE line <> '' AND NOT starts_with(line, '#')),
fe AS (SELECT TRY_CAST(t[1] AS BIGINT) AS src, TRY_CAST(t[2] AS BIGINT) AS dst FROM fl
        WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
          AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL),
fv AS (SELECT src AS id FROM fe UNION SELECT dst FROM fe),
busiest AS (SELECT src FROM fe GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
e AS (SELECT src, dst, weight FROM (SELECT src, dst, 1 AS weight FROM fe) WHERE weight IS NOT NULL),
sp(id, dist, path) USING KEY (id) AS (
  SELECT id, CAST(0 AS BIGINT), [id] FROM fv WHERE id = (SELECT src FROM busiest)
  UNION ALL
  SELECT e.dst, f.dist + e.weight, list_append(f.path, e.dst)
  FROM sp f JOIN e ON e.src = f.id LEFT JOIN recurring.sp cur ON cur.id = e.dst
  WHERE cur.id IS NULL OR f.dist + e.weight < cur.dist
  QUALIFY row_number() OVER (PARTITION BY e.dst ORDER BY f.dist + e.weight, f.path) = 1),
res AS (SELECT fv.id, coalesce(CAST(sp.dist AS DOUBLE), CAST('Infinity' AS DOUBLE)) AS dist,
               coalesce(sp.path, CAST([] AS BIGINT[])) AS path
        FROM fv LEFT JOIN sp ON sp.id = fv.id)
SELECT id AS user_id, dist, path FROM res WHERE id = 64
