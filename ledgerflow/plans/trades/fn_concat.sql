SELECT tickerSymbol, company_name || ' (' || tickerSymbol || ')' AS label FROM stockinfo
