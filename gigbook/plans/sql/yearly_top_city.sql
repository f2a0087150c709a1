WITH g AS (
  SELECT c.name AS city, CAST(year(k.dateofconcert) AS INTEGER) AS year, count(*) AS n FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, city DESC) AS rk, sum(n) OVER (PARTITION BY year) AS total FROM g)
SELECT year, city, CAST(n AS BIGINT) AS n, CAST(n AS DOUBLE) / total AS share FROM r WHERE rk = 1
