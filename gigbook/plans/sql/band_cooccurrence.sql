WITH b AS (SELECT DISTINCT id, name FROM band),
k AS (SELECT DISTINCT id, otherbands FROM concert),
m AS (SELECT DISTINCT k.id AS concert_id, u.band_id FROM k, unnest(k.otherbands) AS u(band_id) JOIN b ON b.id = u.band_id)
SELECT x.band_id AS band_a, y.band_id AS band_b, ba.name AS name_a, bb.name AS name_b, CAST(count(*) AS BIGINT) AS n
FROM m x JOIN m y ON x.concert_id = y.concert_id AND x.band_id < y.band_id
JOIN b ba ON ba.id = x.band_id JOIN b bb ON bb.id = y.band_id
GROUP BY 1, 2, 3, 4
