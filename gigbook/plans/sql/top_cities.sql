WITH counts AS (
  SELECT c.name, count(*) AS n
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
  GROUP BY c.name
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, name DESC) AS BIGINT) AS rank, name, CAST(n AS BIGINT) AS n
FROM counts ORDER BY n DESC, name DESC LIMIT 20
