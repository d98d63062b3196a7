WITH judged AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID,
         epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us,
         CASE WHEN CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan' THEN trip_distance END AS distance
  FROM taxi_trips
), flagged AS (
  SELECT pickup_date, VendorID, us <= 0 OR us > 86400000000 AS slow, coalesce(us > 0 AND distance * 36000000 > us, false) AS fast
  FROM judged
)
SELECT pickup_date, VendorID, count(*) FILTER (slow) AS bad_duration, count(*) FILTER (fast) AS bad_speed, count(*) AS outliers
FROM flagged WHERE slow OR fast GROUP BY ALL
