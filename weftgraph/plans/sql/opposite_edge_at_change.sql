WITH valid AS (
  SELECT DISTINCT update_id, src, dst, CASE WHEN lower(trim(op, ' ' || chr(9))) = 'upsert' THEN weight END AS weight, updated_at FROM edge_updates
  WHERE lower(trim(op, ' ' || chr(9))) = 'delete' OR (lower(trim(op, ' ' || chr(9))) = 'upsert' AND weight IS NOT NULL)
), latest AS (
  SELECT c.update_id, o.update_id AS other_id, o.weight FROM valid c JOIN valid o ON o.src = c.dst AND o.dst = c.src AND o.updated_at <= c.updated_at
  QUALIFY row_number() OVER (PARTITION BY c.update_id ORDER BY o.updated_at DESC, o.update_id DESC) = 1
), before AS (
  SELECT src, dst, max(weight) AS weight FROM coauthor_edges GROUP BY src, dst
)
SELECT c.update_id, c.src, c.dst, CAST(c.updated_at AS TIMESTAMP) AS updated_at, c.weight, CASE WHEN l.update_id IS NOT NULL THEN l.weight ELSE b.weight END AS opposite_weight
FROM valid c LEFT JOIN latest l ON l.update_id = c.update_id LEFT JOIN before b ON b.src = c.dst AND b.dst = c.src
WHERE c.src <> c.dst
