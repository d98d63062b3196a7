SELECT tickerSymbol, count(*) AS n_rows FROM stocktrade
WHERE tickerSymbol IS NOT NULL AND tickerSymbol NOT IN (SELECT tickerSymbol FROM stockinfo WHERE tickerSymbol IS NOT NULL)
GROUP BY tickerSymbol
