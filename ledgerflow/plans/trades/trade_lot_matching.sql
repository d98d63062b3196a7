-- Trades as ranges of share numbers, bought and sold ones joined where their ranges overlap.
WITH legs AS (
  SELECT *, sum(quantity) OVER (PARTITION BY tickerSymbol, tradeType ORDER BY transaction_id) AS stop
  FROM ({valid_trades}) WHERE tradeType IN ('BUY', 'SELL')
)
SELECT b.tickerSymbol, b.transaction_id AS buy_id, s.transaction_id AS sell_id,
       CAST(least(b.stop, s.stop) - greatest(b.stop - b.quantity, s.stop - s.quantity) AS BIGINT) AS shares,
       shares * (CAST(b.price AS DOUBLE) / b.quantity) AS cost, shares * (CAST(s.price AS DOUBLE) / s.quantity) AS proceeds
FROM legs b JOIN legs s ON b.tickerSymbol = s.tickerSymbol AND b.tradeType = 'BUY' AND s.tradeType = 'SELL'
  AND b.stop - b.quantity < s.stop AND s.stop - s.quantity < b.stop
