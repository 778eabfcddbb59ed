WITH e AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, src < dst AS fwd, weight
           FROM coauthor_edges WHERE src <> dst),
w AS (SELECT a, b, weight, count(*) FILTER (WHERE fwd) AS f, count(*) FILTER (WHERE NOT fwd) AS r FROM e GROUP BY a, b, weight)
SELECT a, b, CAST(sum(f) AS BIGINT) AS forward, CAST(sum(r) AS BIGINT) AS backward FROM w GROUP BY a, b
HAVING bool_or(weight IS NOT NULL AND f <> r)
