SELECT regexp_replace(line, '\r$', '') AS line, CAST(count(*) AS BIGINT) AS n, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM log_lines GROUP BY 1 HAVING count(*) >= 2
