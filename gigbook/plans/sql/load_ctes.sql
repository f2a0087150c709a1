ld_rows AS (SELECT * FROM {rows}),
ld_city AS (SELECT * FROM city WHERE {keep}),
ld_venue AS (SELECT * FROM venue WHERE {keep}),
ld_band AS (SELECT * FROM band WHERE {keep}),
ld_concert AS (SELECT * FROM concert WHERE {keep}),
city_new AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM ld_city) + row_number() OVER (ORDER BY first_line) AS BIGINT) AS id,
         name, 'DE' AS country
  FROM (SELECT city AS name, min(line_no) AS first_line FROM ld_rows GROUP BY city) f
  WHERE NOT EXISTS (SELECT 1 FROM ld_city c WHERE c.name = f.name)
),
city_ids AS (
  SELECT name, max(id) AS id FROM (SELECT id, name FROM ld_city UNION ALL SELECT id, name FROM city_new) GROUP BY name
),
rows_c AS (SELECT r.*, ci.id AS cityid FROM ld_rows r JOIN city_ids ci ON ci.name = r.city),
venue_new AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM ld_venue) + row_number() OVER (ORDER BY first_line) AS BIGINT) AS id,
         name, cityid
  FROM (SELECT venue AS name, cityid, min(line_no) AS first_line FROM rows_c GROUP BY venue, cityid) f
  WHERE NOT EXISTS (SELECT 1 FROM ld_venue v WHERE v.name = f.name AND v.cityid = f.cityid)
),
venue_ids AS (
  SELECT name, cityid, max(id) AS id
  FROM (SELECT id, name, cityid FROM ld_venue UNION ALL SELECT id, name, cityid FROM venue_new) GROUP BY name, cityid
),
items AS (SELECT line_no, generate_subscripts(bands, 1) AS pos, unnest(bands) AS name FROM ld_rows),
band_new AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM ld_band) + row_number() OVER (ORDER BY first.l, first.p) AS BIGINT) AS id,
         name
  FROM (SELECT name, min(struct_pack(l := line_no, p := pos)) AS first FROM items GROUP BY name) f
  WHERE NOT EXISTS (SELECT 1 FROM ld_band b WHERE b.name = f.name)
),
band_ids AS (
  SELECT name, max(id) AS id FROM (SELECT id, name FROM ld_band UNION ALL SELECT id, name FROM band_new) GROUP BY name
),
lists AS (
  SELECT i.line_no, list(b.id ORDER BY i.pos) AS otherbands
  FROM items i JOIN band_ids b ON b.name = i.name GROUP BY i.line_no
),
concert_new AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM ld_concert) + row_number() OVER (ORDER BY r.line_no) AS BIGINT) AS id,
         r.dateofconcert, r.dateformat, vi.id AS venueid, l.otherbands, r.canceled,
         r.price_boxoffice, r.price_preselling, 'EUR' AS currency
  FROM rows_c r
  JOIN venue_ids vi ON vi.name = r.venue AND vi.cityid = r.cityid
  LEFT JOIN lists l ON l.line_no = r.line_no
)
