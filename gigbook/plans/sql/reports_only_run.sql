WITH {listing},
counts AS (
  SELECT c.name, count(*) AS n
  FROM concert k JOIN venue v ON k.venueid = v.id JOIN city c ON v.cityid = c.id GROUP BY c.name
),
ctop AS (SELECT row_number() OVER (ORDER BY n DESC, name DESC) AS rank, name, n FROM counts ORDER BY n DESC, name DESC LIMIT 20),
bm AS (SELECT unnest(otherbands) AS band_id FROM concert),
bcounts AS (SELECT lb.id, lb.name, count(*) AS n FROM bm JOIN lb ON bm.band_id = lb.id GROUP BY lb.id, lb.name),
btop AS (SELECT row_number() OVER (ORDER BY n DESC, name DESC, id) AS rank, name, n FROM bcounts ORDER BY n DESC, name DESC, id LIMIT 20)
SELECT 'listing' AS document, CAST(1 AS BIGINT) AS line_no,
       'Bisher haben ' || (SELECT count_if(NOT canceled) FROM listing) || ' Konzerte stattgefunden:' AS line
UNION ALL SELECT 'listing', 2, ''
UNION ALL SELECT 'listing', 3, '| Datum | Ort | Venue | Andere Bands | Abgesagt? |'
UNION ALL SELECT 'listing', 4, '|-------|-----|-------|--------------|-----------|'
UNION ALL SELECT 'listing', 4 + seq + section - 1, '| **' || year || '** |' FROM sectioned WHERE starts = 1
UNION ALL SELECT 'listing', 4 + seq + section, '| ' || date_text || ' | ' || city || ' | ' || venue || ' | ' || bands || ' | ' || status || ' |' FROM sectioned
UNION ALL SELECT 'listing', 5 + (SELECT count(*) FROM listing) + (SELECT coalesce(sum(starts), 0) FROM sectioned), ''
UNION ALL SELECT 'cities', 1, '| # | Ort | Anzahl |'
UNION ALL SELECT 'cities', 2, '|---|---|---|'
UNION ALL SELECT 'cities', rank + 2, '| ' || rank || ' | ' || name || ' | ' || n || ' |' FROM ctop
UNION ALL SELECT 'cities', (SELECT count(*) FROM ctop) + 3, ''
UNION ALL SELECT 'bands', 1, '| # | Band | Anzahl |'
UNION ALL SELECT 'bands', 2, '|---|---|---|'
UNION ALL SELECT 'bands', rank + 2, '| ' || rank || ' | ' || name || ' | ' || n || ' |' FROM btop
UNION ALL SELECT 'bands', (SELECT count(*) FROM btop) + 3, ''
