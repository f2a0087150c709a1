WITH {log},
m AS (SELECT line_no, unnest(bands) AS name FROM checked WHERE error IS NULL)
SELECT name, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines, max(line_no) AS last_line_no
FROM m GROUP BY name
