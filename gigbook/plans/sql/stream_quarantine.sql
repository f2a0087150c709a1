WITH {log}
SELECT c.line_no, l.line, c.error FROM checked c JOIN log_lines l ON l.line_no = c.line_no WHERE c.error IS NOT NULL
