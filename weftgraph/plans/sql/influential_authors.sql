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
j AS (SELECT a.author_id, a.name, r.rank FROM authors a JOIN r ON r.id = a.author_id),
rep AS (SELECT CAST(row_number() OVER (ORDER BY rank DESC, author_id, name NULLS LAST) AS INTEGER) AS position, author_id, name, rank
        FROM j WHERE rank > 0.5 * (SELECT max(rank) FROM j))
SELECT position, author_id, name, rank FROM rep
