WITH valid AS (
  SELECT DISTINCT update_id, src, dst, lower(trim(op, ' ' || chr(9))) AS op, weight, CAST(updated_at AS TIMESTAMP) AS updated_at FROM edge_updates
  WHERE lower(trim(op, ' ' || chr(9))) = 'delete' OR (lower(trim(op, ' ' || chr(9))) = 'upsert' AND weight IS NOT NULL)
), moments AS (
  SELECT unnest([TIMESTAMP '2024-04-01', TIMESTAMP '2024-10-01']) AS moment
), winners AS (
  SELECT moment, src, dst, op, weight FROM valid JOIN moments ON updated_at <= moment
  QUALIFY row_number() OVER (PARTITION BY moment, src, dst ORDER BY updated_at DESC, update_id DESC) = 1
), states AS (
  SELECT moment, e.src, e.dst, e.weight FROM coauthor_edges e CROSS JOIN moments m
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.moment = m.moment AND w.src = e.src AND w.dst = e.dst)
  UNION ALL SELECT moment, src, dst, weight FROM winners WHERE op = 'upsert'
), counts AS (
  SELECT src, dst, weight, count(*) FILTER (moment = TIMESTAMP '2024-04-01') AS a, count(*) FILTER (moment = TIMESTAMP '2024-10-01') AS b
  FROM states GROUP BY src, dst, weight
)
SELECT src, dst, weight, least(a, b) AS kept, a - least(a, b) AS removed, b - least(a, b) AS added FROM counts
