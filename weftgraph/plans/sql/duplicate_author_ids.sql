SELECT author_id, count(*) AS rows, count(DISTINCT name) AS names
FROM authors GROUP BY author_id HAVING count(*) >= 2
