SELECT DISTINCT author_id, CAST(0.15 AS DOUBLE) AS rank FROM authors
