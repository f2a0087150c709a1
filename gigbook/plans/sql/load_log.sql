WITH {log}, {load:prefix}
SELECT * FROM concert_new
