WITH valid AS ({valid_trades}),
kept AS (SELECT * FROM valid WHERE NOT coalesce(quantity > 5000, false)),
totals AS (SELECT tickerSymbol, CAST(sum(quantity) AS BIGINT) AS totalQuantity
           FROM kept WHERE tradeType = 'BUY' GROUP BY tickerSymbol)
SELECT tickerSymbol, 'BUY' AS tradeType, totalQuantity FROM totals
WHERE totalQuantity = (SELECT max(totalQuantity) FROM totals)
