SELECT 'extracted' AS stage, count(*) AS n_rows, 19 AS n_columns FROM taxi_trips
UNION ALL
SELECT 'loaded', (SELECT count(*) FROM ({clean_trips})), 19
