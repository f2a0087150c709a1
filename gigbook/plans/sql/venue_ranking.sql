WITH g AS (
  SELECT v.id, v.name AS venue, c.name AS city, count(*) AS n
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
  GROUP BY v.id, v.name, c.name
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, city DESC, venue DESC, id ASC) AS BIGINT) AS rank, venue, city, CAST(n AS BIGINT) AS n
FROM g ORDER BY n DESC, city DESC, venue DESC, id ASC LIMIT 20
