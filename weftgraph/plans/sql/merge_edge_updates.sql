WITH u AS (SELECT DISTINCT * FROM edge_updates),
ok AS (SELECT update_id, src, dst, lower(trim(op, ' ' || chr(9))) AS op, weight, updated_at FROM u
       WHERE lower(trim(op, ' ' || chr(9))) = 'delete' OR (lower(trim(op, ' ' || chr(9))) = 'upsert' AND weight IS NOT NULL)),
agg AS (SELECT src, dst, arg_max({'op': op, 'weight': weight}, (updated_at, update_id)) AS c,
               max(updated_at) AS updated_at, count(DISTINCT update_id) AS changes FROM ok GROUP BY src, dst),
win AS (SELECT src, dst, c.op AS op, c.weight AS weight, updated_at, changes FROM agg),
merged AS (SELECT src, dst, weight FROM coauthor_edges e WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.src = e.src AND w.dst = e.dst)
           UNION ALL SELECT src, dst, weight FROM win WHERE op = 'upsert')
SELECT src, dst, weight FROM merged
