WITH p AS (SELECT DISTINCT c.name AS city, CAST(year(k.dateofconcert) AS INTEGER) AS year FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id WHERE NOT k.canceled),
d AS (SELECT city, min(year) AS debut FROM p GROUP BY city),
y AS (SELECT year, count(*) AS n_cities FROM p GROUP BY year),
nw AS (SELECT debut AS year, count(*) AS new_cities FROM d GROUP BY debut)
SELECT y.year, CAST(y.n_cities AS BIGINT) AS n_cities, CAST(coalesce(nw.new_cities, 0) AS BIGINT) AS new_cities,
       CAST((SELECT count(*) FROM d WHERE d.debut <= y.year) AS BIGINT) AS cumulative_cities
FROM y LEFT JOIN nw ON nw.year = y.year
