SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade ORDER BY price DESC NULLS FIRST, transaction_id
