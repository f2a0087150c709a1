WITH {log},
orphans AS (
  SELECT DISTINCT 'venue_city' AS kind, v.id AS row_id, v.cityid AS missing_id
  FROM venue v WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.id = v.cityid)
  UNION ALL
  SELECT DISTINCT 'concert_venue', k.id, k.venueid
  FROM concert k WHERE NOT EXISTS (SELECT 1 FROM venue v WHERE v.id = k.venueid)
  UNION ALL
  SELECT DISTINCT 'concert_band', m.id, m.band_id
  FROM (SELECT id, unnest(otherbands) AS band_id FROM concert) m
  WHERE m.band_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM band b WHERE b.id = m.band_id)
),
dups AS (
  SELECT id FROM city GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT id FROM venue GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT id FROM band GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT id FROM concert GROUP BY id HAVING count(*) > 1
)
SELECT error AS "check", CAST(count(*) AS BIGINT) AS n, min(line_no) AS first_line_no
FROM checked WHERE error IS NOT NULL GROUP BY error
UNION ALL
SELECT kind, count(*), CAST(NULL AS BIGINT) FROM orphans GROUP BY kind
UNION ALL
SELECT 'duplicate_id', count(*), NULL FROM dups HAVING count(*) > 0
