SELECT tickerSymbol, company_name FROM stockinfo WHERE company_name IS NOT NULL AND length(company_name) <= 255
