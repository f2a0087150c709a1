WITH {log}
SELECT line_no, error FROM checked WHERE error IS NOT NULL
