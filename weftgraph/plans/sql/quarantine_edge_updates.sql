SELECT DISTINCT update_id, src, dst, op,
  CASE WHEN op IS NULL OR lower(trim(op, ' ' || chr(9))) NOT IN ('upsert', 'delete') THEN 'bad_op' ELSE 'missing_weight' END AS reason
FROM edge_updates
WHERE op IS NULL OR lower(trim(op, ' ' || chr(9))) NOT IN ('upsert', 'delete')
   OR (lower(trim(op, ' ' || chr(9))) = 'upsert' AND weight IS NULL)
