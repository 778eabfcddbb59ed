WITH RECURSIVE u AS (SELECT DISTINCT * FROM edge_updates),
ok AS (SELECT update_id, src, dst, lower(trim(op, ' ' || chr(9))) AS op, weight, updated_at FROM u
       WHERE lower(trim(op, ' ' || chr(9))) = 'delete' OR (lower(trim(op, ' ' || chr(9))) = 'upsert' AND weight IS NOT NULL)),
agg AS (SELECT src, dst, arg_max({'op': op, 'weight': weight}, (updated_at, update_id)) AS c,
               max(updated_at) AS updated_at, count(DISTINCT update_id) AS changes FROM ok GROUP BY src, dst),
win AS (SELECT src, dst, c.op AS op, c.weight AS weight, updated_at, changes FROM agg),
merged AS (SELECT src, dst, weight FROM coauthor_edges e WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.src = e.src AND w.dst = e.dst)
           UNION ALL SELECT src, dst, weight FROM win WHERE op = 'upsert'),
uv AS (SELECT author_id AS id FROM authors UNION SELECT src FROM merged UNION SELECT dst FROM merged),
t AS (SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS share FROM merged),
pr(i, id, rank) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM uv
  UNION ALL
  SELECT i + 1, id, 0.15 + 0.85 * sum(c) FROM (
    SELECT i, t.dst AS id, rank * share AS c FROM pr JOIN t ON t.src = pr.id
    UNION ALL SELECT i, id, 0 FROM pr) m
  WHERE i < 20 GROUP BY i, id),
r AS (SELECT id, rank FROM pr WHERE i = 20)
SELECT id AS author_id, rank FROM r
