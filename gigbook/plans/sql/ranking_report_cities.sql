WITH counts AS (
  SELECT c.name, count(*) AS n
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
  GROUP BY c.name
),
top AS (
  SELECT row_number() OVER (ORDER BY n DESC, name DESC) AS rank, name, n FROM counts ORDER BY n DESC, name DESC LIMIT 20
)
SELECT CAST(1 AS BIGINT) AS line_no, '| # | Ort | Anzahl |' AS line
UNION ALL SELECT 2, '|---|---|---|'
UNION ALL SELECT rank + 2, '| ' || rank || ' | ' || name || ' | ' || n || ' |' FROM top
UNION ALL SELECT (SELECT count(*) FROM top) + 3, ''
