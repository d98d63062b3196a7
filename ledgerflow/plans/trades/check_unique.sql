SELECT 'stocktrade' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS n_rows,
       count(DISTINCT (transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform)) AS n_distinct_rows
FROM stocktrade WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'stockinfo', tickerSymbol, count(*), count(DISTINCT (tickerSymbol, company_name))
FROM stockinfo WHERE tickerSymbol IS NOT NULL GROUP BY tickerSymbol HAVING count(*) > 1
