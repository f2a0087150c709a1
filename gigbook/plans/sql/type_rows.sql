WITH {log}
SELECT * FROM typed
