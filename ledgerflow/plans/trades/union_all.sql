SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'BUY'
UNION ALL
SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'SELL'
UNION ALL
SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'B'
UNION ALL
SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM stocktrade WHERE tradeType = 'SELL'
