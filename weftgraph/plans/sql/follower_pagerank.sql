WITH RECURSIVE fl AS (SELECT regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM follower_lines
        WHERE line <> '' AND NOT starts_with(line, '#')),
fe AS (SELECT TRY_CAST(t[1] AS BIGINT) AS src, TRY_CAST(t[2] AS BIGINT) AS dst FROM fl
        WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
          AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL),
fv AS (SELECT src AS id FROM fe UNION SELECT dst FROM fe),
t AS (SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS share FROM fe),
pr(i, id, rank) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM fv
  UNION ALL
  SELECT i + 1, id, 0.15 + 0.85 * sum(c) FROM (
    SELECT i, t.dst AS id, rank * share AS c FROM pr JOIN t ON t.src = pr.id
    UNION ALL SELECT i, id, 0 FROM pr) m
  WHERE i < 20 GROUP BY i, id),
r AS (SELECT id, rank FROM pr WHERE i = 20)
SELECT id AS user_id, rank FROM r
