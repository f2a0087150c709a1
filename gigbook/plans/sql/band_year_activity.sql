WITH b AS (SELECT DISTINCT id, name FROM band),
m AS (SELECT id, dateofconcert, unnest(otherbands) AS band_id FROM concert)
SELECT b.id AS band_id, CAST(year(m.dateofconcert) AS INTEGER) AS year, b.name, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT m.id) AS BIGINT) AS n_concerts, min(m.dateofconcert) AS first_date, max(m.dateofconcert) AS last_date
FROM m JOIN b ON b.id = m.band_id GROUP BY b.id, 2, b.name
