SELECT CAST(position AS INTEGER) AS position, column_name, data_type, CAST(non_null AS BIGINT) AS non_null FROM (
  SELECT unnest([
    {'position': 1, 'column_name': 'VendorID', 'data_type': 'int', 'non_null': count(VendorID)},
    {'position': 2, 'column_name': 'tpep_pickup_datetime', 'data_type': 'timestamp_ntz', 'non_null': count(tpep_pickup_datetime)},
    {'position': 3, 'column_name': 'tpep_dropoff_datetime', 'data_type': 'timestamp_ntz', 'non_null': count(tpep_dropoff_datetime)},
    {'position': 4, 'column_name': 'passenger_count', 'data_type': 'double', 'non_null': count(passenger_count)},
    {'position': 5, 'column_name': 'trip_distance', 'data_type': 'double', 'non_null': count(trip_distance)},
    {'position': 6, 'column_name': 'RatecodeID', 'data_type': 'double', 'non_null': count(RatecodeID)},
    {'position': 7, 'column_name': 'store_and_fwd_flag', 'data_type': 'string', 'non_null': count(store_and_fwd_flag)},
    {'position': 8, 'column_name': 'PULocationID', 'data_type': 'int', 'non_null': count(PULocationID)},
    {'position': 9, 'column_name': 'DOLocationID', 'data_type': 'int', 'non_null': count(DOLocationID)},
    {'position': 10, 'column_name': 'payment_type', 'data_type': 'bigint', 'non_null': count(payment_type)},
    {'position': 11, 'column_name': 'fare_amount', 'data_type': 'double', 'non_null': count(fare_amount)},
    {'position': 12, 'column_name': 'extra', 'data_type': 'double', 'non_null': count(extra)},
    {'position': 13, 'column_name': 'mta_tax', 'data_type': 'double', 'non_null': count(mta_tax)},
    {'position': 14, 'column_name': 'tip_amount', 'data_type': 'double', 'non_null': count(tip_amount)},
    {'position': 15, 'column_name': 'tolls_amount', 'data_type': 'double', 'non_null': count(tolls_amount)},
    {'position': 16, 'column_name': 'improvement_surcharge', 'data_type': 'double', 'non_null': count(improvement_surcharge)},
    {'position': 17, 'column_name': 'total_amount', 'data_type': 'double', 'non_null': count(total_amount)},
    {'position': 18, 'column_name': 'congestion_surcharge', 'data_type': 'double', 'non_null': count(congestion_surcharge)},
    {'position': 19, 'column_name': 'Airport_fee', 'data_type': 'double', 'non_null': count(Airport_fee)}
  ], recursive := true) FROM taxi_trips
)
