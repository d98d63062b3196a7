SELECT * FROM stockinfo WHERE tickerSymbol LIKE 'N%'
