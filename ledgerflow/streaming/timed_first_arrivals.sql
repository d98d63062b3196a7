-- First arrivals flattened, with an event time, and their lag in seconds.
SELECT f.*, a.arrival_ts,
       (epoch_us(a.arrival_ts) - epoch_us(f.event_time)) / 1000000.0 AS lag_seconds
FROM ({flat_records}) f JOIN ({first_arrivals}) a ON f.seq_no = a.seq_no
WHERE f.event_time IS NOT NULL
