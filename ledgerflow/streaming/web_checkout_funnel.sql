WITH hits AS (
  SELECT user_id, event_time, path FROM ({timed_first_arrivals}) WHERE lag_seconds <= 60 AND user_id IS NOT NULL
), marked AS (
  SELECT *, CAST(coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS INTEGER) AS new_session
  FROM hits WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM marked
), products AS (
  SELECT *, min(event_time) FILTER (path LIKE '/products/%') OVER (PARTITION BY user_id, session) AS viewed,
         min(event_time) OVER (PARTITION BY user_id, session) AS start FROM numbered
), carts AS (
  SELECT *, min(event_time) FILTER (path = '/cart' AND event_time >= viewed) OVER (PARTITION BY user_id, session) AS carted
  FROM products
), steps AS (
  SELECT min(start) AS start, min(viewed) AS viewed, min(carted) AS carted,
         min(event_time) FILTER (path = '/checkout' AND event_time >= carted) AS checked_out
  FROM carts GROUP BY user_id, session
)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(viewed) AS viewed, count(carted) AS carted,
       count(checked_out) AS checked_out
FROM steps GROUP BY day
