SELECT tickerSymbol, tradeType, count(tickerSymbol) AS stockCount FROM stocktrade GROUP BY tickerSymbol, tradeType
