WITH valid AS ({valid_trades})
SELECT tickerSymbol, 'BUY' AS tradeType, count(*) AS stockCount
FROM valid WHERE tradeType = 'BUY' GROUP BY tickerSymbol HAVING count(*) >= 3
ORDER BY stockCount DESC
