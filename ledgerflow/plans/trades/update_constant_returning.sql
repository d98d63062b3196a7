-- The busiest ticker whose BUY trades may all take a quantity of 500, its BUY trades with that quantity.
WITH valid AS ({valid_trades}),
busiest AS (
  SELECT tickerSymbol FROM valid WHERE tradeType = 'BUY' GROUP BY tickerSymbol HAVING min(price) > 500
  ORDER BY count(*) DESC, tickerSymbol LIMIT 1
)
SELECT transaction_id, tickerSymbol, tradeType, price, CAST(500 AS INTEGER) AS quantity, trading_platform
FROM valid WHERE tradeType = 'BUY' AND tickerSymbol = (SELECT tickerSymbol FROM busiest)
