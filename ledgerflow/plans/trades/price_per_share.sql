WITH valid AS ({valid_trades}), companies AS ({published_companies})
SELECT v.transaction_id, v.tickerSymbol, v.tradeType, v.price, v.quantity,
       CAST(round(CAST(CAST(v.price AS DOUBLE) / v.quantity AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS pricePerShare,
       c.company_name
FROM valid v JOIN companies c ON v.tickerSymbol = c.tickerSymbol
