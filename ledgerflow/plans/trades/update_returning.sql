WITH valid AS ({valid_trades})
SELECT tickerSymbol AS tickersymbol, tradeType AS tradetype,
       CAST(CAST(price AS DOUBLE) * 1.10 AS FLOAT) AS new_price
FROM valid WHERE price <= 20000
