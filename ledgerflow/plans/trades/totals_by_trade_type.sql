WITH valid AS ({valid_trades})
SELECT tradeType, CAST(sum(quantity) AS BIGINT) AS tradeSum, sum(CAST(price AS DOUBLE)) AS priceSum
FROM valid GROUP BY tradeType
