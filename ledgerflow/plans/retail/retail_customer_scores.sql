WITH buyers AS (
  SELECT CustomerID, max(OrderDate) AS last_order, count(DISTINCT OrderID) AS orders,
         CAST(round(sum(Quantity * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(24,10))), 2) AS DECIMAL(38,2)) AS spent
  FROM ({clean_lines}) WHERE OrderID NOT LIKE 'C%' GROUP BY CustomerID
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INT) AS spending_score
FROM buyers
