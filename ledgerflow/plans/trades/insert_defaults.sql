WITH valid AS ({valid_trades})
SELECT transaction_id + (SELECT max(transaction_id) FROM valid) AS transaction_id, tickerSymbol, tradeType, price, quantity,
       'XTB' AS trading_platform
FROM valid
