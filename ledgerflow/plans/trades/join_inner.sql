SELECT t.transaction_id, t.tickerSymbol, t.tradeType, t.price, t.quantity, t.trading_platform, c.tickerSymbol AS company_ticker, c.company_name FROM stocktrade t JOIN stockinfo c ON t.tickerSymbol = c.tickerSymbol
