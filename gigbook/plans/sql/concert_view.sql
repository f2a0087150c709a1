SELECT k.dateofconcert, c.name AS city, v.name AS venue, k.otherbands,
       CASE WHEN k.canceled THEN 'abgesagt' ELSE '' END AS status
FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id
