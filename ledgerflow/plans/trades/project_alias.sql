WITH valid AS ({valid_trades})
SELECT transaction_id, tickerSymbol AS ticker, CAST(price AS DOUBLE) * quantity AS gross_value FROM valid
