WITH v AS (SELECT author_id AS id FROM authors UNION SELECT src FROM coauthor_edges UNION SELECT dst FROM coauthor_edges),
d AS (SELECT dst AS id, count(*) AS n FROM coauthor_edges GROUP BY dst)
SELECT v.id AS author_id, CAST(coalesce(d.n, 0) AS BIGINT) AS in_degree FROM v LEFT JOIN d USING (id)
