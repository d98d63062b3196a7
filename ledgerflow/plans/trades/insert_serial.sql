WITH valid AS ({valid_trades})
SELECT (SELECT max(transaction_id) FROM valid) + row_number() OVER (ORDER BY transaction_id) AS transaction_id,
       tickerSymbol, tradeType, price, quantity, 'XTB' AS trading_platform
FROM valid
