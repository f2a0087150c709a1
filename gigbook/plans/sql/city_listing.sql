WITH {listing}
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS seq, dateofconcert, date_text, city, venue, bands, status
FROM listing WHERE city = 'Kalmbrück'
