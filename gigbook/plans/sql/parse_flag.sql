WITH {log}
SELECT line_no, canceled_text, canceled FROM parsed
