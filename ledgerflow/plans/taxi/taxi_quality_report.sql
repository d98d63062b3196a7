WITH rows AS (SELECT *, count(*) AS copies FROM ({trips_zero_normalized}) GROUP BY ALL),
flags AS (
  SELECT copies,
    (VendorID IS NULL OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
     OR passenger_count IS NULL OR (CAST(passenger_count AS VARCHAR) ILIKE '%nan') OR trip_distance IS NULL OR (CAST(trip_distance AS VARCHAR) ILIKE '%nan')
     OR RatecodeID IS NULL OR (CAST(RatecodeID AS VARCHAR) ILIKE '%nan') OR store_and_fwd_flag IS NULL OR PULocationID IS NULL
     OR DOLocationID IS NULL OR payment_type IS NULL OR fare_amount IS NULL OR (CAST(fare_amount AS VARCHAR) ILIKE '%nan')
     OR extra IS NULL OR (CAST(extra AS VARCHAR) ILIKE '%nan') OR mta_tax IS NULL OR (CAST(mta_tax AS VARCHAR) ILIKE '%nan') OR tip_amount IS NULL OR (CAST(tip_amount AS VARCHAR) ILIKE '%nan')
     OR tolls_amount IS NULL OR (CAST(tolls_amount AS VARCHAR) ILIKE '%nan') OR improvement_surcharge IS NULL OR (CAST(improvement_surcharge AS VARCHAR) ILIKE '%nan')
     OR total_amount IS NULL OR (CAST(total_amount AS VARCHAR) ILIKE '%nan') OR congestion_surcharge IS NULL OR (CAST(congestion_surcharge AS VARCHAR) ILIKE '%nan')
     OR Airport_fee IS NULL OR (CAST(Airport_fee AS VARCHAR) ILIKE '%nan')) AS missing_value,
    NOT (tpep_pickup_datetime >= TIMESTAMP '2026-03-01' AND tpep_pickup_datetime < TIMESTAMP '2026-04-01') AS outside,
    tpep_dropoff_datetime < tpep_pickup_datetime AS before_pickup,
    total_amount < 0 AS negative_total,
    trip_distance = 0 AS zero_distance
  FROM rows
)
SELECT 'repeated_row' AS check_name, CAST(sum(copies) - count(*) AS BIGINT) AS n_rows FROM flags
UNION ALL SELECT 'missing_value', CAST(coalesce(sum(copies) FILTER (WHERE missing_value), 0) AS BIGINT) FROM flags
UNION ALL SELECT 'pickup_outside_month', CAST(coalesce(sum(copies) FILTER (WHERE outside), 0) AS BIGINT) FROM flags
UNION ALL SELECT 'dropoff_before_pickup', CAST(coalesce(sum(copies) FILTER (WHERE before_pickup), 0) AS BIGINT) FROM flags
UNION ALL SELECT 'negative_total', CAST(coalesce(sum(copies) FILTER (WHERE negative_total), 0) AS BIGINT) FROM flags
UNION ALL SELECT 'zero_distance', CAST(coalesce(sum(copies) FILTER (WHERE zero_distance), 0) AS BIGINT) FROM flags
