WITH RECURSIVE b AS (SELECT DISTINCT id, name FROM band),
k AS (SELECT DISTINCT id, otherbands FROM concert),
m AS (SELECT DISTINCT k.id AS concert_id, u.band_id FROM k, unnest(k.otherbands) AS u(band_id) JOIN b ON b.id = u.band_id),
e AS (SELECT DISTINCT x.band_id AS src, y.band_id AS dst FROM m x JOIN m y ON x.concert_id = y.concert_id AND x.band_id <> y.band_id),
reach(node, root) AS (
  SELECT id, id FROM b
  UNION
  SELECT e.dst, reach.root FROM reach JOIN e ON e.src = reach.node
),
comp AS (SELECT node, min(root) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) AS component_size FROM comp GROUP BY component)
SELECT b.id AS band_id, b.name, comp.component, CAST(sizes.component_size AS BIGINT) AS component_size
FROM b JOIN comp ON comp.node = b.id JOIN sizes ON sizes.component = comp.component
