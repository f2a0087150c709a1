SELECT CAST(coalesce(len(otherbands), 0) AS INTEGER) AS bill_size, CAST(count(*) AS BIGINT) AS n_concerts,
       CAST(count_if(canceled) AS BIGINT) AS n_canceled
FROM (SELECT DISTINCT * FROM concert) GROUP BY 1
