WITH {listing},
per AS (SELECT year, count_if(NOT canceled) AS held, count(*) AS n FROM listing GROUP BY year)
SELECT year AS year_label, CAST(1 AS BIGINT) AS line_no, 'Bisher haben ' || held || ' Konzerte stattgefunden:' AS line FROM per
UNION ALL SELECT year, 2, '' FROM per
UNION ALL SELECT year, 3, '| Datum | Ort | Venue | Andere Bands | Abgesagt? |' FROM per
UNION ALL SELECT year, 4, '|-------|-----|-------|--------------|-----------|' FROM per
UNION ALL SELECT year, 5, '| **' || year || '** |' FROM per
UNION ALL SELECT year, 5 + row_number() OVER (PARTITION BY year ORDER BY seq),
       '| ' || date_text || ' | ' || city || ' | ' || venue || ' | ' || bands || ' | ' || status || ' |' FROM listing
UNION ALL SELECT year, n + 6, '' FROM per
