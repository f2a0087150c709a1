SELECT CAST(count(*) AS BIGINT) AS n
FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
WHERE NOT k.canceled
