SELECT n.needle, (SELECT count(*) FROM doc_lines WHERE contains(line, n.needle)) AS lines
FROM (VALUES ('a'), ('b'), ('the'), ('é')) n(needle)
