SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'BUY'
UNION
SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'SELL'
UNION
SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'B'
UNION
SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'SELL'
