WITH cleaned AS ({clean_trips})
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips,
       sum(passenger_count) AS passengers, sum(fare_amount) AS fare, sum(total_amount) AS revenue
FROM cleaned GROUP BY ALL
