WITH totals AS (SELECT tickerSymbol, CAST(sum(quantity) AS BIGINT) AS totalQuantity
                FROM stocktrade WHERE tradeType = 'BUY' GROUP BY tickerSymbol)
SELECT * FROM totals WHERE totalQuantity >= ALL (SELECT totalQuantity FROM totals)
