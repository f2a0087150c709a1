WITH {log}
SELECT line_no, date_text, d AS dateofconcert FROM parsed
