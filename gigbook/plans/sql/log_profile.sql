WITH {log},
s AS (
  SELECT unnest([0, 1, 2, 3, 4, 5, 6, 7, 8]) AS field,
         unnest([date_text, city, venue, bands_text, canceled_text, boxoffice_text, presale_text, pattern, note]) AS value
  FROM log_fields
),
names AS (
  SELECT * FROM (VALUES (0, 'date_text'), (1, 'city'), (2, 'venue'), (3, 'bands_text'), (4, 'canceled_text'),
                        (5, 'boxoffice_text'), (6, 'presale_text'), (7, 'pattern'), (8, 'note')) t(field, name)
),
g AS (
  SELECT field, count(value) AS n_present, count_if(value = '') AS n_empty,
         count(DISTINCT CASE WHEN value <> '' THEN value END) AS n_distinct, max(length(value)) AS max_length
  FROM s GROUP BY field
)
SELECT CAST(names.field AS INTEGER) AS field, names.name, CAST(coalesce(n_present, 0) AS BIGINT) AS n_present,
       CAST(coalesce(n_empty, 0) AS BIGINT) AS n_empty, CAST(coalesce(n_distinct, 0) AS BIGINT) AS n_distinct,
       CAST(coalesce(max_length, 0) AS INTEGER) AS max_length
FROM names LEFT JOIN g ON g.field = names.field
