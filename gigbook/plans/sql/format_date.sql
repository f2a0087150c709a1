WITH k AS (SELECT DISTINCT id, dateofconcert, dateformat FROM concert),
f AS (
  SELECT id, dateofconcert, dateformat,
         regexp_replace(regexp_replace(regexp_replace(dateformat, 'yyyy|YYYY', lpad(CAST(year(dateofconcert) AS VARCHAR), 4, '0'), 'g'),
           'mm|MM', strftime(dateofconcert, '%m'), 'g'), 'dd|DD', strftime(dateofconcert, '%d'), 'g') AS date_text
  FROM k
)
SELECT id, dateofconcert, dateformat, date_text, right(date_text, 4) AS year FROM f
