SELECT tickerSymbol, tradeType, CAST(sum(quantity) AS BIGINT) AS tradeSum, sum(CAST(price AS DOUBLE)) AS priceSum FROM stocktrade GROUP BY tickerSymbol, tradeType
