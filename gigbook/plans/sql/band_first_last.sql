WITH b AS (SELECT DISTINCT id, name FROM band),
k AS (SELECT DISTINCT * FROM concert),
m AS (SELECT id, dateofconcert, canceled, unnest(otherbands) AS band_id FROM k)
SELECT b.id AS band_id, b.name, min(m.dateofconcert) AS first_date, max(m.dateofconcert) AS last_date,
       CAST(count(DISTINCT m.id) AS BIGINT) AS n_concerts,
       CAST(count(DISTINCT CASE WHEN NOT m.canceled THEN m.id END) AS BIGINT) AS n_held,
       CAST(max(m.dateofconcert) - min(m.dateofconcert) AS INTEGER) AS span_days
FROM m JOIN b ON b.id = m.band_id GROUP BY b.id, b.name
