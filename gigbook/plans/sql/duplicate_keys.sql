SELECT 'city' AS table_name, id, CAST(count(*) AS BIGINT) AS n_rows, count(DISTINCT (id, name, country)) = 1 AS identical
FROM city GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'venue', id, count(*), count(DISTINCT (id, name, cityid)) = 1 FROM venue GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'band', id, count(*), count(DISTINCT (id, name)) = 1 FROM band GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'concert', id, count(*),
       count(DISTINCT (id, dateofconcert, dateformat, venueid, otherbands, canceled, price_boxoffice, price_preselling, currency)) = 1
FROM concert GROUP BY id HAVING count(*) > 1 OR id IS NULL
