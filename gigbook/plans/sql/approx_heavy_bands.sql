WITH b AS (SELECT DISTINCT id, name FROM band),
m AS (SELECT unnest(otherbands) AS band_id FROM concert),
counts AS (SELECT b.id, b.name, count(*) AS n FROM m JOIN b ON m.band_id = b.id GROUP BY b.id, b.name)
SELECT id AS band_id, name, CAST(n AS BIGINT) AS n FROM counts WHERE n >= 0.01 * (SELECT sum(n) FROM counts)
