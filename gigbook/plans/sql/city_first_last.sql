SELECT c.name AS city, min(k.dateofconcert) AS first_date, max(k.dateofconcert) AS last_date,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT k.venueid) AS BIGINT) AS n_venues,
       CAST(count_if(starts_with(v.name, '?')) AS BIGINT) AS n_placeholder
FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id GROUP BY c.name
