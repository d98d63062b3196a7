WITH items AS (
  SELECT OrderID, OrderDate, CustomerID, ProductID, CAST(sum(Quantity) AS BIGINT) AS units FROM ({clean_lines}) GROUP BY ALL
)
SELECT r.OrderID AS return_id, r.OrderDate AS return_date, r.CustomerID, r.ProductID, -r.units AS returned_units,
       p.OrderID AS purchase_id, p.OrderDate AS purchase_date, p.units AS purchased_units
FROM items r LEFT JOIN items p
  ON p.CustomerID = r.CustomerID AND p.ProductID = r.ProductID AND p.OrderID NOT LIKE 'C%' AND p.OrderDate <= r.OrderDate
WHERE r.OrderID LIKE 'C%'
QUALIFY row_number() OVER (PARTITION BY r.OrderID, r.OrderDate, r.CustomerID, r.ProductID
                           ORDER BY p.OrderDate DESC NULLS LAST, p.OrderID DESC NULLS LAST) = 1
