SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b FROM doc_lines
