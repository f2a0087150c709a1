SELECT 'city' AS table_name, name, CAST(NULL AS BIGINT) AS cityid, CAST(count(DISTINCT id) AS BIGINT) AS n_ids, max(id) AS winner_id
FROM city GROUP BY name HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'venue', name, cityid, count(DISTINCT id), max(id) FROM venue GROUP BY name, cityid HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'band', name, NULL, count(DISTINCT id), max(id) FROM band GROUP BY name HAVING count(DISTINCT id) > 1
