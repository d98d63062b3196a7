-- The distinct valid trades: every column set, ticker of a published company, lengths within
-- limits, price > 0, quantity > 0, price > quantity, and an id carried by one distinct row only.
SELECT r.*
FROM (SELECT DISTINCT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade) r
WHERE r.transaction_id IS NOT NULL AND r.tickerSymbol IS NOT NULL AND r.tradeType IS NOT NULL
  AND r.price IS NOT NULL AND r.quantity IS NOT NULL AND r.trading_platform IS NOT NULL
  AND length(r.tickerSymbol) <= 5 AND length(r.tradeType) <= 4 AND length(r.trading_platform) <= 3
  AND r.price > 0 AND r.quantity > 0 AND CAST(r.price AS DOUBLE) > CAST(r.quantity AS DOUBLE)
  AND r.tickerSymbol IN (SELECT tickerSymbol FROM stockinfo
                         WHERE company_name IS NOT NULL AND length(company_name) <= 255)
  AND r.transaction_id NOT IN (
      SELECT transaction_id
      FROM (SELECT DISTINCT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade)
      WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
