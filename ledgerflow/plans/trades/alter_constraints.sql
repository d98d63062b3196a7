WITH valid AS ({valid_trades})
SELECT rule_name, transaction_id FROM (
  SELECT transaction_id, unnest([
    CASE WHEN length(tickerSymbol) <> 3 THEN 'ticker_length_3' END,
    CASE WHEN tradeType NOT IN ('BUY', 'SELL') THEN 'trade_type_buy_sell' END
  ]) AS rule_name FROM valid
) WHERE rule_name IS NOT NULL
