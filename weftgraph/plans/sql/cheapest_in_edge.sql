WITH m AS (SELECT dst, min(weight) AS w FROM coauthor_edges WHERE weight IS NOT NULL GROUP BY dst)
SELECT m.dst AS author_id, m.w AS weight, min(e.src) AS src
FROM m JOIN coauthor_edges e ON e.dst = m.dst AND e.weight = m.w GROUP BY m.dst, m.w
