lb AS (SELECT DISTINCT id, name FROM band),
lk AS (SELECT DISTINCT id, otherbands FROM concert),
lm AS (SELECT id AS concert_id, generate_subscripts(otherbands, 1) AS pos, unnest(otherbands) AS band_id FROM lk),
lnamed AS (
  SELECT lm.concert_id, string_agg(coalesce(lb.name, 'null'), ', ' ORDER BY lm.pos) AS bands
  FROM lm LEFT JOIN lb ON lm.band_id = lb.id GROUP BY lm.concert_id
),
lrows AS (
  SELECT k.id, k.dateofconcert, k.canceled,
         regexp_replace(regexp_replace(regexp_replace(k.dateformat, 'yyyy|YYYY', lpad(CAST(year(k.dateofconcert) AS VARCHAR), 4, '0'), 'g'),
           'mm|MM', strftime(k.dateofconcert, '%m'), 'g'), 'dd|DD', strftime(k.dateofconcert, '%d'), 'g') AS date_text,
         c.name AS city,
         CASE WHEN starts_with(v.name, '?') THEN '' ELSE v.name END AS venue,
         coalesce(lnamed.bands, '') AS bands,
         CASE WHEN k.canceled THEN 'ja' ELSE '' END AS status
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
  LEFT JOIN lnamed ON lnamed.concert_id = k.id
),
listing AS (
  SELECT row_number() OVER (ORDER BY dateofconcert DESC, id DESC) AS seq, *, right(date_text, 4) AS year
  FROM lrows
),
flagged AS (
  SELECT *, CASE WHEN lag(year) OVER (ORDER BY seq) IS DISTINCT FROM year THEN 1 ELSE 0 END AS starts
  FROM listing
),
sectioned AS (SELECT *, sum(starts) OVER (ORDER BY seq) AS section FROM flagged)
