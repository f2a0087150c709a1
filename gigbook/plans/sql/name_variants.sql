WITH f AS (
  SELECT 'city' AS table_name, id, name, lower(trim(nfc_normalize(name))) AS folded FROM city
  UNION ALL
  SELECT 'band', id, name, lower(trim(nfc_normalize(name))) FROM band
)
SELECT table_name, folded, CAST(count(DISTINCT name) AS BIGINT) AS n_names, CAST(count(DISTINCT id) AS BIGINT) AS n_ids,
       list(DISTINCT name ORDER BY name) AS names
FROM f GROUP BY table_name, folded HAVING count(DISTINCT name) >= 2
