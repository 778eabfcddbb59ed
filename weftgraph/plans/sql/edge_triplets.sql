WITH n AS (SELECT author_id AS id, min(name) AS name FROM authors GROUP BY author_id)
SELECT e.src, e.dst, e.weight, coalesce(a.name, '') AS src_name, coalesce(b.name, '') AS dst_name
FROM coauthor_edges e LEFT JOIN n a ON a.id = e.src LEFT JOIN n b ON b.id = e.dst
