SELECT table_name, v.c AS column_name, row_key, CAST(v.n AS INTEGER) AS value_length, count(*) AS n_rows FROM (
  SELECT 'stocktrade' AS table_name, CAST(transaction_id AS VARCHAR) AS row_key, unnest([
    CASE WHEN length(tickerSymbol) > 5 THEN {'c': 'tickerSymbol', 'n': length(tickerSymbol)} END,
    CASE WHEN length(tradeType) > 4 THEN {'c': 'tradeType', 'n': length(tradeType)} END,
    CASE WHEN length(trading_platform) > 3 THEN {'c': 'trading_platform', 'n': length(trading_platform)} END
  ]) AS v FROM stocktrade
  UNION ALL
  SELECT 'stockinfo', tickerSymbol, unnest([
    CASE WHEN length(tickerSymbol) > 5 THEN {'c': 'tickerSymbol', 'n': length(tickerSymbol)} END,
    CASE WHEN length(company_name) > 255 THEN {'c': 'company_name', 'n': length(company_name)} END
  ]) FROM stockinfo
) WHERE v IS NOT NULL GROUP BY ALL
