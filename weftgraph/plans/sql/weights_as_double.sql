SELECT src, dst, CAST(weight AS DOUBLE) AS weight FROM coauthor_edges
