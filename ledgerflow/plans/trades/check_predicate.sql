SELECT rule_name, transaction_id, count(*) AS n_rows FROM (
  SELECT transaction_id, unnest([
    CASE WHEN price <= 0 THEN 'price_positive' END,
    CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
    CASE WHEN CAST(price AS DOUBLE) <= CAST(quantity AS DOUBLE) THEN 'price_above_quantity' END
  ]) AS rule_name FROM stocktrade
) WHERE rule_name IS NOT NULL GROUP BY ALL
