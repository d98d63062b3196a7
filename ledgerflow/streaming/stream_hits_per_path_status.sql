SELECT path, status, count(*) AS hits, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({timed_first_arrivals}) WHERE lag_seconds <= 60 GROUP BY ALL
