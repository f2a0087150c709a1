WITH b AS (SELECT DISTINCT id, name FROM band),
m AS (SELECT unnest(otherbands) AS band_id FROM concert),
counts AS (SELECT b.id, b.name, count(*) AS n FROM m JOIN b ON m.band_id = b.id GROUP BY b.id, b.name),
top AS (
  SELECT row_number() OVER (ORDER BY n DESC, name DESC, id) AS rank, name, n FROM counts
  ORDER BY n DESC, name DESC, id LIMIT 20
)
SELECT CAST(1 AS BIGINT) AS line_no, '| # | Band | Anzahl |' AS line
UNION ALL SELECT 2, '|---|---|---|'
UNION ALL SELECT rank + 2, '| ' || rank || ' | ' || name || ' | ' || n || ' |' FROM top
UNION ALL SELECT (SELECT count(*) FROM top) + 3, ''
