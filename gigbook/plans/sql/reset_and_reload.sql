WITH {log}, {load:reset}
SELECT * FROM concert_new
