WITH lines AS ({clean_lines})
SELECT Country, count(DISTINCT OrderID) AS invoices, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS revenue
FROM lines GROUP BY Country
