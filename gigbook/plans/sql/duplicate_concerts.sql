WITH k AS (SELECT DISTINCT * FROM concert),
g AS (
  SELECT dateofconcert, venueid, count(DISTINCT id) AS n_ids, count(DISTINCT CASE WHEN canceled THEN id END) AS n_canceled,
         list(DISTINCT id ORDER BY id) AS ids
  FROM k GROUP BY dateofconcert, venueid HAVING count(DISTINCT id) >= 2
)
SELECT g.dateofconcert, g.venueid, v.name AS venue, c.name AS city, CAST(g.n_ids AS BIGINT) AS n_ids,
       CAST(g.n_canceled AS BIGINT) AS n_canceled, g.ids
FROM g LEFT JOIN venue v ON v.id = g.venueid LEFT JOIN city c ON c.id = v.cityid
