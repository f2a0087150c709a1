SELECT c.name AS city, CAST(count(*) AS BIGINT) AS n, CAST(count_if(k.canceled) AS BIGINT) AS canceled,
       CAST(count_if(k.canceled) AS DOUBLE) / count(*) AS rate
FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id GROUP BY c.name HAVING count(*) >= 10
