SELECT CAST(year(k.dateofconcert) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(NOT k.canceled) AS BIGINT) AS held, CAST(count_if(k.canceled) AS BIGINT) AS canceled,
       CAST(count(DISTINCT c.name) AS BIGINT) AS n_cities, CAST(count(DISTINCT k.venueid) AS BIGINT) AS n_venues
FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id GROUP BY 1
