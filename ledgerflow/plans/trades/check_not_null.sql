SELECT table_name, column_name, row_key, count(*) AS n_rows FROM (
  SELECT 'stocktrade' AS table_name, CAST(transaction_id AS VARCHAR) AS row_key, unnest([
    CASE WHEN transaction_id IS NULL THEN 'transaction_id' END, CASE WHEN tickerSymbol IS NULL THEN 'tickerSymbol' END,
    CASE WHEN tradeType IS NULL THEN 'tradeType' END, CASE WHEN price IS NULL THEN 'price' END,
    CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN trading_platform IS NULL THEN 'trading_platform' END
  ]) AS column_name FROM stocktrade
  UNION ALL
  SELECT 'stockinfo', tickerSymbol, unnest([
    CASE WHEN tickerSymbol IS NULL THEN 'tickerSymbol' END, CASE WHEN company_name IS NULL THEN 'company_name' END
  ]) FROM stockinfo
) WHERE column_name IS NOT NULL GROUP BY ALL
