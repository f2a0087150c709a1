WITH {log},
g AS (
  SELECT line_no, d AS dateofconcert,
         max(d) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM checked WHERE error IS NULL
)
SELECT line_no, dateofconcert, max_before, CAST(max_before - dateofconcert AS INTEGER) AS days_late
FROM g WHERE dateofconcert < max_before
