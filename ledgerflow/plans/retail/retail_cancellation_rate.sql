SELECT Country, count(*) AS lines, count(*) FILTER (OrderID LIKE 'C%') AS cancelled_lines,
       count(*) FILTER (OrderID LIKE 'C%') / count(*)::DOUBLE AS line_share, CAST(sum(abs(Quantity)) AS BIGINT) AS units,
       CAST(coalesce(sum(abs(Quantity)) FILTER (OrderID LIKE 'C%'), 0) AS BIGINT) AS cancelled_units,
       coalesce(sum(abs(Quantity)) FILTER (OrderID LIKE 'C%'), 0) / nullif(sum(abs(Quantity)), 0)::DOUBLE AS unit_share
FROM ({clean_lines}) GROUP BY Country
