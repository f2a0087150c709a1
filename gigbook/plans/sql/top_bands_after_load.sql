WITH {log}, {load:prefix},
b AS (SELECT DISTINCT id, name FROM (SELECT id, name FROM band UNION ALL SELECT id, name FROM band_new)),
m AS (SELECT unnest(otherbands) AS band_id FROM (SELECT otherbands FROM concert UNION ALL SELECT otherbands FROM concert_new)),
counts AS (SELECT b.id, b.name, count(*) AS n FROM m JOIN b ON m.band_id = b.id GROUP BY b.id, b.name)
SELECT CAST(row_number() OVER (ORDER BY n DESC, name DESC, id) AS BIGINT) AS rank, name, CAST(n AS BIGINT) AS n
FROM counts ORDER BY n DESC, name DESC, id LIMIT 20
