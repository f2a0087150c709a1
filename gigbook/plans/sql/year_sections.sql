WITH {listing}
SELECT CAST(section AS BIGINT) AS section, min(year) AS year, CAST(min(seq) AS BIGINT) AS first_seq,
       CAST(max(seq) AS BIGINT) AS last_seq, CAST(count(*) AS BIGINT) AS n
FROM sectioned GROUP BY section
