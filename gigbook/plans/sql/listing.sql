WITH b AS (SELECT DISTINCT id, name FROM band),
k AS (SELECT DISTINCT id, otherbands FROM concert),
m AS (SELECT id AS concert_id, generate_subscripts(otherbands, 1) AS pos, unnest(otherbands) AS band_id FROM k),
named AS (
  SELECT m.concert_id, string_agg(coalesce(b.name, 'null'), ', ' ORDER BY m.pos) AS bands
  FROM m LEFT JOIN b ON m.band_id = b.id GROUP BY m.concert_id
),
rows AS (
  SELECT k.id, k.dateofconcert,
         regexp_replace(regexp_replace(regexp_replace(k.dateformat, 'yyyy|YYYY', lpad(CAST(year(k.dateofconcert) AS VARCHAR), 4, '0'), 'g'),
           'mm|MM', strftime(k.dateofconcert, '%m'), 'g'), 'dd|DD', strftime(k.dateofconcert, '%d'), 'g') AS date_text,
         c.name AS city,
         CASE WHEN starts_with(v.name, '?') THEN '' ELSE v.name END AS venue,
         coalesce(named.bands, '') AS bands,
         CASE WHEN k.canceled THEN 'ja' ELSE '' END AS status
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
  LEFT JOIN named ON named.concert_id = k.id
)
SELECT CAST(row_number() OVER (ORDER BY dateofconcert DESC, id DESC) AS BIGINT) AS seq,
       dateofconcert, date_text, city, venue, bands, status
FROM rows
