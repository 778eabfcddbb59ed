WITH RECURSIVE u AS (SELECT DISTINCT * FROM edge_updates),
ok AS (SELECT update_id, src, dst, lower(trim(op, ' ' || chr(9))) AS op, weight, updated_at FROM u
       WHERE lower(trim(op, ' ' || chr(9))) = 'delete' OR (lower(trim(op, ' ' || chr(9))) = 'upsert' AND weight IS NOT NULL)),
agg AS (SELECT src, dst, arg_max({'op': op, 'weight': weight}, (updated_at, update_id)) AS c,
               max(updated_at) AS updated_at, count(DISTINCT update_id) AS changes FROM ok GROUP BY src, dst),
win AS (SELECT src, dst, c.op AS op, c.weight AS weight, updated_at, changes FROM agg),
merged AS (SELECT src, dst, weight FROM coauthor_edges e WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.src = e.src AND w.dst = e.dst)
           UNION ALL SELECT src, dst, weight FROM win WHERE op = 'upsert'),
uv AS (SELECT author_id AS id FROM authors UNION SELECT src FROM merged UNION SELECT dst FROM merged),
e AS (SELECT src, dst, weight FROM merged WHERE weight IS NOT NULL),
sp(id, dist, path) USING KEY (id) AS (
  SELECT id, CAST(0 AS BIGINT), [id] FROM uv WHERE id = 17
  UNION ALL
  SELECT e.dst, f.dist + e.weight, list_append(f.path, e.dst)
  FROM sp f JOIN e ON e.src = f.id LEFT JOIN recurring.sp cur ON cur.id = e.dst
  WHERE cur.id IS NULL OR f.dist + e.weight < cur.dist
  QUALIFY row_number() OVER (PARTITION BY e.dst ORDER BY f.dist + e.weight, f.path) = 1),
res AS (SELECT uv.id, coalesce(CAST(sp.dist AS DOUBLE), CAST('Infinity' AS DOUBLE)) AS dist,
               coalesce(sp.path, CAST([] AS BIGINT[])) AS path
        FROM uv LEFT JOIN sp ON sp.id = uv.id)
SELECT id AS author_id, dist, path FROM res
