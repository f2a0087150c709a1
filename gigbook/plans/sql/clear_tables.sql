SELECT table_name, CAST(0 AS BIGINT) AS n_rows
FROM (VALUES ('city'), ('venue'), ('band'), ('concert')) t(table_name)
