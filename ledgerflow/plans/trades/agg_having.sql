SELECT tickerSymbol, count(tickerSymbol) AS stockCount FROM stocktrade WHERE tradeType = 'BUY' GROUP BY tickerSymbol HAVING count(tickerSymbol) >= 100
