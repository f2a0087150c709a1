WITH {log}
SELECT city, CAST(count(*) AS BIGINT) AS n, CAST(count_if(NOT canceled) AS BIGINT) AS held, max(line_no) AS last_line_no
FROM checked WHERE error IS NULL GROUP BY city
