SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE price > 10000 AND quantity <> 100
