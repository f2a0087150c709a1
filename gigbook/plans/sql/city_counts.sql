SELECT c.name, CAST(count(*) AS BIGINT) AS n, CAST(count_if(NOT k.canceled) AS BIGINT) AS held
FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
GROUP BY c.name
