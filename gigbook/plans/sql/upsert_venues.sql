WITH {log}, {load:prefix}
SELECT id, name, cityid FROM venue_new
