WITH valid AS (
  SELECT DISTINCT update_id, src, dst, lower(trim(op, ' ' || chr(9))) AS op, weight, CAST(updated_at AS TIMESTAMP) AS updated_at FROM edge_updates
  WHERE lower(trim(op, ' ' || chr(9))) = 'delete' OR (lower(trim(op, ' ' || chr(9))) = 'upsert' AND weight IS NOT NULL)
), counting AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY src, dst, updated_at ORDER BY update_id DESC) = 1
), periods AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY src, dst ORDER BY updated_at) AS valid_to FROM counting
), firsts AS (
  SELECT src, dst, min(updated_at) AS valid_to FROM counting GROUP BY src, dst
)
SELECT e.src, e.dst, e.weight, NULL AS valid_from, f.valid_to FROM coauthor_edges e LEFT JOIN firsts f ON e.src = f.src AND e.dst = f.dst
UNION ALL
SELECT src, dst, weight, updated_at, valid_to FROM periods WHERE op = 'upsert'
