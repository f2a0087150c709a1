SELECT id, name, CASE WHEN starts_with(name, '?') THEN '' ELSE name END AS shown FROM venue
