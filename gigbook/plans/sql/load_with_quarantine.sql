WITH {log}, {load:typed}
SELECT * FROM concert_new
