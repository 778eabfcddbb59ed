SELECT src, dst, weight FROM coauthor_edges
UNION ALL SELECT dst AS src, src AS dst, weight FROM coauthor_edges
