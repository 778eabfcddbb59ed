WITH t AS (SELECT src AS id FROM coauthor_edges UNION ALL SELECT dst FROM coauthor_edges WHERE dst <> src)
SELECT id AS author_id, count(*) AS edges FROM t WHERE id NOT IN (SELECT author_id FROM authors) GROUP BY id
