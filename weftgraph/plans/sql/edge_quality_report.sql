WITH e AS (SELECT src, dst, weight FROM coauthor_edges),
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
pairs AS (SELECT src, dst, count(DISTINCT coalesce(CAST(weight AS VARCHAR), 'null')) AS nw FROM e GROUP BY src, dst)
SELECT
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, weight FROM e)) AS repeated_rows,
  (SELECT count(*) FROM pairs WHERE nw > 1) AS parallel_pairs,
  (SELECT count(*) FROM e WHERE weight IS NULL) AS null_weights,
  (SELECT count(*) FROM e WHERE weight = 0) AS zero_weights,
  (SELECT count(*) FROM ids WHERE id NOT IN (SELECT author_id FROM authors)) AS dangling_ids,
  (SELECT count(*) FROM pairs p WHERE src <> dst AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.src = p.dst AND q.dst = p.src)) AS one_way_pairs
