-- The fact rows with their dimensions, but for the surrogate keys, which may be any numbers.
WITH counts AS (SELECT ProductID, Description, count(*) AS n FROM ({clean_lines}) GROUP BY ALL),
names AS (SELECT ProductID, min(Description) AS product_name FROM counts c
          WHERE n = (SELECT max(n) FROM counts d WHERE d.ProductID = c.ProductID) GROUP BY ProductID)
SELECT OrderID, OrderDate, ProductID, product_name, CustomerID, Country, Quantity, UnitPrice
FROM ({clean_lines}) JOIN names USING (ProductID)
