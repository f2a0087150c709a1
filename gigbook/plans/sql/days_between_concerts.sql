WITH h AS (
  SELECT k.id, k.dateofconcert, c.name AS city
  FROM (SELECT DISTINCT * FROM concert) k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
  WHERE NOT k.canceled
),
o AS (
  SELECT *, lag(id) OVER w AS prev_id, lag(city) OVER w AS prev_city, lag(dateofconcert) OVER w AS prev_date
  FROM h WINDOW w AS (ORDER BY dateofconcert, id)
)
SELECT id, dateofconcert, city, prev_id, prev_city, CAST(dateofconcert - prev_date AS INTEGER) AS gap_days FROM o
