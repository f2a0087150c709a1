WITH g AS (
  SELECT c.name AS city, CAST(year(k.dateofconcert) AS INTEGER) AS year, count(*) AS n, count_if(NOT k.canceled) AS held
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id GROUP BY 1, 2
)
SELECT city, year, CAST(n AS BIGINT) AS n, CAST(held AS BIGINT) AS held,
       CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, city ASC) AS BIGINT) AS rank_in_year
FROM g
