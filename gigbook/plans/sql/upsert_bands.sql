WITH {log}, {load:prefix}
SELECT id, name FROM band_new
