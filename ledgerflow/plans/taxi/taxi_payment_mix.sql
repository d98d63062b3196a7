WITH cleaned AS ({clean_trips})
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, payment_type, count(*) AS trips,
       sum(fare_amount) AS fare, sum(tip_amount) AS tips,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_rate
FROM cleaned GROUP BY ALL
