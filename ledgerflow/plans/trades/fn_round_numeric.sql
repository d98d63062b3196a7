WITH valid AS ({valid_trades})
SELECT transaction_id, CAST(round(CAST(CAST(price AS DOUBLE) / quantity AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS pricePerShare FROM valid
