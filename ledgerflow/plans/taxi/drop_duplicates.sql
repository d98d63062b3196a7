SELECT DISTINCT * FROM ({trips_zero_normalized})
