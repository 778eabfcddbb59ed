WITH RECURSIVE v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
t AS (SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS share FROM coauthor_edges),
d(id, delta) AS (
  SELECT id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT t.dst, 0.85 * sum(d.delta * t.share)
  FROM d JOIN t ON t.src = d.id WHERE d.delta > 0.0001 GROUP BY t.dst)
SELECT id AS author_id, sum(delta) AS rank FROM d GROUP BY id
