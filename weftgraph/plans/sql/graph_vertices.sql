WITH v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
n AS (SELECT author_id AS id, min(name) AS name FROM authors GROUP BY author_id)
SELECT v.id AS author_id, coalesce(n.name, '') AS name FROM v LEFT JOIN n USING (id)
