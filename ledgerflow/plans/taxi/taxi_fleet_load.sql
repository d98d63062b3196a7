WITH trips AS (
  SELECT VendorID, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM ({drop_duplicates})
  WHERE epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) BETWEEN 1 AND 86400000000
), hours AS (
  SELECT *, unnest(range(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour_start FROM trips
), pieces AS (
  SELECT VendorID, hour_start, greatest(s, hour_start) AS s, least(e, hour_start + INTERVAL 1 HOUR) AS e FROM hours
), moments AS (
  SELECT a.VendorID, a.hour_start, count(*) AS trips
  FROM (SELECT DISTINCT VendorID, hour_start, s FROM pieces) a
  JOIN pieces b ON b.VendorID = a.VendorID AND b.hour_start = a.hour_start AND b.s <= a.s AND b.e > a.s
  GROUP BY a.VendorID, a.hour_start, a.s
)
SELECT VendorID, hour_start, max(trips) AS peak_trips,
       (SELECT sum(epoch_us(e) - epoch_us(s)) / 3600000000.0::DOUBLE FROM pieces p
        WHERE p.VendorID = m.VendorID AND p.hour_start = m.hour_start) AS average_trips
FROM moments m GROUP BY VendorID, hour_start
