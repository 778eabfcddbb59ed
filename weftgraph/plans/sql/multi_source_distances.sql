WITH RECURSIVE v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
e AS (SELECT src, dst, weight FROM coauthor_edges WHERE weight IS NOT NULL),
ms(source, id, dist) USING KEY (source, id) AS (
  SELECT id, id, CAST(0 AS BIGINT) FROM v WHERE id IN (17, 42, 101)
  UNION ALL
  SELECT f.source, e.dst, min(f.dist + e.weight)
  FROM ms f JOIN e ON e.src = f.id LEFT JOIN recurring.ms cur ON cur.source = f.source AND cur.id = e.dst
  GROUP BY f.source, e.dst, cur.dist
  HAVING cur.dist IS NULL OR min(f.dist + e.weight) < cur.dist)
SELECT source, id AS author_id, CAST(dist AS DOUBLE) AS dist FROM ms
