WITH {listing}
SELECT CAST(1 AS BIGINT) AS line_no, 'Bisher haben ' || (SELECT count_if(NOT canceled) FROM listing) || ' Konzerte stattgefunden:' AS line
UNION ALL SELECT 2, ''
UNION ALL SELECT 3, '| Datum | Ort | Venue | Andere Bands | Abgesagt? |'
UNION ALL SELECT 4, '|-------|-----|-------|--------------|-----------|'
UNION ALL SELECT 4 + seq + section - 1, '| **' || year || '** |' FROM sectioned WHERE starts = 1
UNION ALL SELECT 4 + seq + section, '| ' || date_text || ' | ' || city || ' | ' || venue || ' | ' || bands || ' | ' || status || ' |' FROM sectioned
UNION ALL SELECT 5 + (SELECT count(*) FROM listing) + (SELECT coalesce(sum(starts), 0) FROM sectioned), ''
