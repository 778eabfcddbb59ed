SELECT line FROM doc_lines WHERE contains(line, 'a')
