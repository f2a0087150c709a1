WITH b AS (SELECT DISTINCT id, name FROM band),
m AS (SELECT id AS concert_id, unnest(otherbands) AS band_id FROM concert)
SELECT b.id AS band_id, b.name, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT m.concert_id) AS BIGINT) AS n_concerts
FROM m JOIN b ON m.band_id = b.id GROUP BY b.id, b.name
