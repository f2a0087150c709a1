WITH db AS (SELECT DISTINCT * FROM band), dk AS (SELECT DISTINCT * FROM concert),
s AS (
  SELECT 'band' AS table_name, (SELECT count(*) FROM band) AS rows_before, (SELECT count(*) FROM db) AS rows_after,
         (SELECT count(*) FROM (SELECT id FROM db GROUP BY id HAVING count(*) > 1)) AS conflicts
  UNION ALL
  SELECT 'concert', (SELECT count(*) FROM concert), (SELECT count(*) FROM dk),
         (SELECT count(*) FROM (SELECT id FROM dk GROUP BY id HAVING count(*) > 1))
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_before - rows_after AS BIGINT) AS removed, CAST(conflicts AS BIGINT) AS conflicts
FROM s
