WITH pairs AS (
  SELECT src AS id, dst AS other FROM coauthor_edges WHERE src <> dst
  UNION SELECT dst, src FROM coauthor_edges WHERE src <> dst
), vertices AS (
  SELECT author_id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges
), degrees AS (SELECT id, count(*) AS n FROM pairs GROUP BY id),
closed AS (
  SELECT a.id, count(*) AS n FROM pairs a JOIN pairs b ON a.other = b.id AND a.other < b.other
  JOIN pairs c ON c.id = a.id AND c.other = b.other GROUP BY a.id
)
SELECT author_id, coalesce(d.n, 0) AS coauthors, coalesce(c.n, 0) AS triangles,
  CASE WHEN d.n > 1 THEN coalesce(c.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM vertices LEFT JOIN degrees d ON d.id = author_id LEFT JOIN closed c ON c.id = author_id
