WITH g AS (
  SELECT CAST(isodow(k.dateofconcert) AS INTEGER) AS weekday, count(*) AS n, count_if(NOT k.canceled) AS held
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id WHERE regexp_matches(k.dateformat, 'dd|DD') GROUP BY 1
)
SELECT weekday, CAST(n AS BIGINT) AS n, CAST(held AS BIGINT) AS held, CAST(n AS DOUBLE) / (SELECT sum(n) FROM g) AS share FROM g
