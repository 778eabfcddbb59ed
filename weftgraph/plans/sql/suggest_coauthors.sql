WITH pairs AS (
  SELECT src AS id, dst AS other FROM coauthor_edges WHERE src <> dst
  UNION SELECT dst, src FROM coauthor_edges WHERE src <> dst
), shared AS (
  SELECT a.id AS author_id, b.other AS suggested, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.other = b.id
  WHERE a.id IN (42, 376) AND b.other <> a.id AND (a.id, b.other) NOT IN (SELECT (id, other) FROM pairs)
  GROUP BY ALL
), placed AS (
  SELECT author_id, CAST(row_number() OVER (PARTITION BY author_id ORDER BY shared DESC, suggested) AS INT) AS position, suggested, shared
  FROM shared
)
SELECT * FROM placed WHERE position <= 10
