WITH h AS (
  SELECT k.id, k.dateofconcert, c.name AS city
  FROM (SELECT DISTINCT * FROM concert) k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
  WHERE NOT k.canceled AND k.dateformat <> 'yyyy'
),
d AS (SELECT DISTINCT dateofconcert FROM h),
r AS (SELECT dateofconcert, dateofconcert - CAST(row_number() OVER (ORDER BY dateofconcert) AS INTEGER) AS run FROM d),
s AS (SELECT run, min(dateofconcert) AS start_date, max(dateofconcert) AS end_date, count(*) AS n_days FROM r GROUP BY run HAVING count(*) >= 2)
SELECT s.start_date, s.end_date, CAST(s.n_days AS INTEGER) AS n_days,
       CAST(count(DISTINCT h.id) AS BIGINT) AS n_concerts, CAST(count(DISTINCT h.city) AS BIGINT) AS n_cities
FROM s JOIN r ON r.run = s.run JOIN h ON h.dateofconcert = r.dateofconcert
GROUP BY s.start_date, s.end_date, s.n_days
