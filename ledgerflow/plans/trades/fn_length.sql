SELECT tickerSymbol, CAST(length(tickerSymbol) AS INTEGER) AS ticker_length, CAST(length(company_name) AS INTEGER) AS name_length FROM stockinfo
