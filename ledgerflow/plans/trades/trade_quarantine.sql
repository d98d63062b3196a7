WITH rows AS (
  SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform, count(*) AS n_copies
  FROM stocktrade GROUP BY ALL
), conflicts AS (
  SELECT transaction_id FROM rows WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
), companies AS ({published_companies}),
judged AS (
  SELECT r.transaction_id, r.n_copies, unnest([
    CASE WHEN r.transaction_id IS NULL OR r.tickerSymbol IS NULL OR r.tradeType IS NULL OR r.price IS NULL
              OR r.quantity IS NULL OR r.trading_platform IS NULL THEN 'not_null' END,
    CASE WHEN length(r.tickerSymbol) > 5 OR length(r.tradeType) > 4 OR length(r.trading_platform) > 3 THEN 'max_length' END,
    CASE WHEN r.price <= 0 THEN 'price_positive' END,
    CASE WHEN r.quantity <= 0 THEN 'quantity_positive' END,
    CASE WHEN CAST(r.price AS DOUBLE) <= CAST(r.quantity AS DOUBLE) THEN 'price_above_quantity' END,
    CASE WHEN r.tickerSymbol IS NOT NULL AND r.tickerSymbol NOT IN (SELECT tickerSymbol FROM companies) THEN 'unknown_ticker' END,
    CASE WHEN r.transaction_id IN (SELECT transaction_id FROM conflicts) THEN 'duplicate_id' END
  ]) AS rule_name
  FROM rows r
)
SELECT transaction_id, rule_name, CAST(sum(n_copies) AS BIGINT) AS n_rows
FROM judged WHERE rule_name IS NOT NULL GROUP BY transaction_id, rule_name
