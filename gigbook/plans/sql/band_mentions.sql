WITH b AS (SELECT DISTINCT id, name FROM band),
k AS (SELECT DISTINCT id, otherbands FROM concert),
m AS (SELECT id AS concert_id, CAST(generate_subscripts(otherbands, 1) AS INTEGER) AS pos, unnest(otherbands) AS band_id FROM k)
SELECT m.concert_id, m.pos, m.band_id, b.name FROM m LEFT JOIN b ON m.band_id = b.id
