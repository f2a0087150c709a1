WITH {log}
SELECT * FROM prefix
