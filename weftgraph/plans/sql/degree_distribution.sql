WITH v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
d AS (SELECT src AS id, count(*) AS n FROM coauthor_edges GROUP BY src),
o AS (SELECT CAST(coalesce(d.n, 0) AS BIGINT) AS out_degree FROM v LEFT JOIN d USING (id))
SELECT out_degree, count(*) AS vertices FROM o GROUP BY out_degree
