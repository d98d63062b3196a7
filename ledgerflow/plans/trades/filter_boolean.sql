SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE (tradeType = 'BUY' AND quantity > 1000) OR trading_platform IS NULL
