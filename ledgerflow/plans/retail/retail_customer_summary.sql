WITH lines AS ({clean_lines})
SELECT CustomerID, count(DISTINCT OrderID) AS invoices, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS revenue, min(OrderDate) AS first_order,
       max(OrderDate) AS last_order, count(*) FILTER (WHERE starts_with(OrderID, 'C')) AS cancelled_lines
FROM lines GROUP BY CustomerID
