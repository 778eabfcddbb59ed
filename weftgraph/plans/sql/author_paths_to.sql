WITH RECURSIVE v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
e AS (SELECT src, dst, weight FROM coauthor_edges WHERE weight IS NOT NULL),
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
