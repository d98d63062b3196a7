-- The trips with -0.0 written as 0.0, so equal numbers compare equal when grouping.
SELECT VendorID,
       tpep_pickup_datetime,
       tpep_dropoff_datetime,
       passenger_count + 0.0 AS passenger_count,
       trip_distance + 0.0 AS trip_distance,
       RatecodeID + 0.0 AS RatecodeID,
       store_and_fwd_flag,
       PULocationID,
       DOLocationID,
       payment_type,
       fare_amount + 0.0 AS fare_amount,
       extra + 0.0 AS extra,
       mta_tax + 0.0 AS mta_tax,
       tip_amount + 0.0 AS tip_amount,
       tolls_amount + 0.0 AS tolls_amount,
       improvement_surcharge + 0.0 AS improvement_surcharge,
       total_amount + 0.0 AS total_amount,
       congestion_surcharge + 0.0 AS congestion_surcharge,
       Airport_fee + 0.0 AS Airport_fee
FROM taxi_trips
