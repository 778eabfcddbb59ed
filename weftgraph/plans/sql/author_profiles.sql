WITH RECURSIVE v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
t AS (SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS share FROM coauthor_edges),
pr(i, id, rank) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT i + 1, id, 0.15 + 0.85 * sum(c) FROM (
    SELECT i, t.dst AS id, rank * share AS c FROM pr JOIN t ON t.src = pr.id
    UNION ALL SELECT i, id, 0 FROM pr) m
  WHERE i < 20 GROUP BY i, id),
r AS (SELECT id, rank FROM pr WHERE i = 20),
pairs AS (SELECT a, b, max(weight) AS weight FROM (
  SELECT src AS a, dst AS b, weight FROM coauthor_edges UNION ALL SELECT dst, src, weight FROM coauthor_edges) e WHERE a <> b GROUP BY a, b),
circle AS (SELECT a, count(*) AS coauthors, arg_min(b, (-weight, b)) FILTER (WHERE weight IS NOT NULL) AS closest FROM pairs GROUP BY a),
names AS (SELECT author_id, min(name) AS name FROM authors GROUP BY author_id)
SELECT r.id AS author_id, coalesce(name, '') AS name, coalesce(coauthors, 0) AS coauthors, closest, rank
FROM r LEFT JOIN circle ON a = r.id LEFT JOIN names ON names.author_id = r.id
