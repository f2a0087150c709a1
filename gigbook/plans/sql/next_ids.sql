SELECT 'city' AS table_name, CAST(coalesce(max(id), 0) + 1 AS BIGINT) AS next_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_ids FROM city
UNION ALL SELECT 'venue', coalesce(max(id), 0) + 1, count(*), count(DISTINCT id) FROM venue
UNION ALL SELECT 'band', coalesce(max(id), 0) + 1, count(*), count(DISTINCT id) FROM band
UNION ALL SELECT 'concert', coalesce(max(id), 0) + 1, count(*), count(DISTINCT id) FROM concert
