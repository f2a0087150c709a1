WITH {log},
c AS (SELECT city, count(*) AS n FROM log_fields WHERE n_fields >= 2 GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY n DESC, city ASC) AS BIGINT) AS rank, city, CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, city ASC LIMIT 20
