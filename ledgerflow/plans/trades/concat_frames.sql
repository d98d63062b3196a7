SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType IN ('BUY', 'SELL')
