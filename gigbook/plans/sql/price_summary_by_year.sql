SELECT CAST(year(dateofconcert) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n,
       CAST(count(price_boxoffice) AS BIGINT) AS n_box, min(price_boxoffice) AS min_box, max(price_boxoffice) AS max_box,
       CAST(avg(price_boxoffice) AS DOUBLE) AS avg_box,
       CAST(count(price_preselling) AS BIGINT) AS n_pre, min(price_preselling) AS min_pre, max(price_preselling) AS max_pre,
       CAST(avg(price_preselling) AS DOUBLE) AS avg_pre
FROM (SELECT DISTINCT * FROM concert) GROUP BY 1
