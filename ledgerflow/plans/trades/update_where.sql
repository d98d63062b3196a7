WITH valid AS ({valid_trades})
SELECT transaction_id, tickerSymbol, tradeType,
       CASE WHEN price < 10000 THEN CAST(CAST(price AS DOUBLE) * 2 AS FLOAT) ELSE price END AS price,
       quantity, trading_platform
FROM valid
