WITH valid AS ({valid_trades}),
totals AS (SELECT tickerSymbol, CAST(sum(quantity) AS BIGINT) AS totalQuantity
           FROM valid WHERE tradeType = 'BUY' GROUP BY tickerSymbol)
SELECT tickerSymbol, 'BUY' AS tradeType, totalQuantity FROM totals
WHERE totalQuantity = (SELECT max(totalQuantity) FROM totals)
