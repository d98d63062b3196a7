WITH items AS (SELECT DISTINCT OrderID, ProductID FROM ({clean_lines}) WHERE OrderID NOT LIKE 'C%'),
total AS (SELECT count(DISTINCT OrderID) AS n FROM items),
single AS (SELECT ProductID, count(*) AS orders FROM items GROUP BY ProductID)
SELECT a.ProductID AS product_a, b.ProductID AS product_b, any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) AS orders_both, count(*)::DOUBLE * any_value(n) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM items a JOIN items b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
JOIN single x ON x.ProductID = a.ProductID JOIN single y ON y.ProductID = b.ProductID, total
GROUP BY 1, 2 HAVING 100 * count(*) >= any_value(n)
