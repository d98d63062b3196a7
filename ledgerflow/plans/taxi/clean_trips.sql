-- Trips without null or NaN in any column, one copy of each.
SELECT DISTINCT * FROM ({trips_zero_normalized})
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND NOT (CAST(passenger_count AS VARCHAR) ILIKE '%nan')
  AND trip_distance IS NOT NULL AND NOT (CAST(trip_distance AS VARCHAR) ILIKE '%nan')
  AND RatecodeID IS NOT NULL AND NOT (CAST(RatecodeID AS VARCHAR) ILIKE '%nan')
  AND store_and_fwd_flag IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND payment_type IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT (CAST(fare_amount AS VARCHAR) ILIKE '%nan') AND extra IS NOT NULL AND NOT (CAST(extra AS VARCHAR) ILIKE '%nan')
  AND mta_tax IS NOT NULL AND NOT (CAST(mta_tax AS VARCHAR) ILIKE '%nan') AND tip_amount IS NOT NULL AND NOT (CAST(tip_amount AS VARCHAR) ILIKE '%nan')
  AND tolls_amount IS NOT NULL AND NOT (CAST(tolls_amount AS VARCHAR) ILIKE '%nan')
  AND improvement_surcharge IS NOT NULL AND NOT (CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan')
  AND total_amount IS NOT NULL AND NOT (CAST(total_amount AS VARCHAR) ILIKE '%nan')
  AND congestion_surcharge IS NOT NULL AND NOT (CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan')
  AND Airport_fee IS NOT NULL AND NOT (CAST(Airport_fee AS VARCHAR) ILIKE '%nan')
