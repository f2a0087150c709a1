WITH {log},
g AS (
  SELECT line_no, d, canceled,
         max(d) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM checked WHERE error IS NULL
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n, CAST(count_if(NOT canceled) AS BIGINT) AS held,
       CAST(count_if(d < before) AS BIGINT) AS late
FROM g GROUP BY 1
