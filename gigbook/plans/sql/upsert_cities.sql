WITH {log}, {load:prefix}
SELECT id, name, country FROM city_new
