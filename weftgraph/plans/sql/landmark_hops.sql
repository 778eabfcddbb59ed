WITH RECURSIVE v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
lm(id, grp, hops) USING KEY (id, grp) AS (
  SELECT id, id, 0 FROM v WHERE id IN (17, 42)
  UNION ALL
  SELECT DISTINCT e.src, f.grp, f.hops + 1
  FROM lm f JOIN coauthor_edges e ON e.dst = f.id
  LEFT JOIN recurring.lm cur ON cur.id = e.src AND cur.grp = f.grp
  WHERE cur.id IS NULL)
SELECT id AS author_id, grp AS landmark, CAST(hops AS INTEGER) AS hops FROM lm
