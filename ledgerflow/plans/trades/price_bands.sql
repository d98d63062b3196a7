WITH valid AS ({valid_trades})
SELECT tickerSymbol AS tickersymbol,
       CASE WHEN price < 2000 THEN 'Low' WHEN price < 50000 THEN 'Medium' ELSE 'High' END AS priceCategory,
       NULLIF(price, CAST(12933.6 AS FLOAT)) AS priceValue,
       COALESCE(price, CAST(34548 AS FLOAT)) AS bonus_value
FROM valid
