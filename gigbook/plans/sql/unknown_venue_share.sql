SELECT c.name AS city, CAST(count(*) AS BIGINT) AS n, CAST(count_if(starts_with(v.name, '?')) AS BIGINT) AS n_unknown,
       CAST(count_if(starts_with(v.name, '?')) AS DOUBLE) / count(*) AS share,
       CAST(count(DISTINCT CASE WHEN NOT starts_with(v.name, '?') THEN v.id END) AS BIGINT) AS n_known_venues
FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id GROUP BY c.name
