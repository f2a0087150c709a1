WITH b AS (SELECT DISTINCT id, name FROM band),
k AS (SELECT DISTINCT id, otherbands FROM concert),
m AS (SELECT id AS concert_id, generate_subscripts(otherbands, 1) AS pos, unnest(otherbands) AS band_id FROM k),
named AS (
  SELECT m.concert_id,
         string_agg(coalesce(b.name, 'null'), ', ' ORDER BY m.pos) AS bands,
         count_if(b.id IS NULL) AS n_unknown
  FROM m LEFT JOIN b ON m.band_id = b.id GROUP BY m.concert_id
)
SELECT k.id, CAST(coalesce(len(k.otherbands), 0) AS BIGINT) AS n_bands,
       coalesce(named.bands, '') AS bands, CAST(coalesce(named.n_unknown, 0) AS BIGINT) AS n_unknown
FROM k LEFT JOIN named ON named.concert_id = k.id
