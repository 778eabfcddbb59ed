WITH changes AS (
  SELECT DISTINCT update_id, CAST(date_trunc('month', updated_at) AS DATE) AS month, CAST(updated_at AS DATE) AS day,
    lower(trim(op, ' ' || chr(9))) AS op, (src, dst) AS pair FROM edge_updates
)
SELECT 'total' AS level, NULL AS month, NULL AS day, NULL AS op, count(*) AS changes, count(DISTINCT pair) AS pairs FROM changes
UNION ALL SELECT 'month', month, NULL, NULL, count(*), count(DISTINCT pair) FROM changes GROUP BY month
UNION ALL SELECT 'day', month, day, NULL, count(*), count(DISTINCT pair) FROM changes GROUP BY month, day
UNION ALL SELECT 'op', month, day, op, count(*), count(DISTINCT pair) FROM changes GROUP BY month, day, op
