-- Debit 15000 of price and credit 4343; the source must hold at least 15000 before.
-- Source and target are the smallest ids that allow it.
WITH valid AS ({valid_trades}),
source AS (
  SELECT min(transaction_id) AS id FROM valid
  WHERE price >= 15000
    AND CAST(CAST(price AS DOUBLE) + (-15000) AS FLOAT) > 0 AND quantity > 0 AND CAST(CAST(CAST(price AS DOUBLE) + (-15000) AS FLOAT) AS DOUBLE) > CAST(quantity AS DOUBLE)
),
target AS (
  SELECT min(transaction_id) AS id FROM valid
  WHERE transaction_id <> (SELECT id FROM source)
    AND CAST(CAST(price AS DOUBLE) + (4343) AS FLOAT) > 0 AND quantity > 0 AND CAST(CAST(CAST(price AS DOUBLE) + (4343) AS FLOAT) AS DOUBLE) > CAST(quantity AS DOUBLE)
)
SELECT transaction_id, tickerSymbol, tradeType, CASE WHEN transaction_id = source.id THEN CAST(CAST(price AS DOUBLE) + (-15000) AS FLOAT)
            WHEN transaction_id = target.id THEN CAST(CAST(price AS DOUBLE) + (4343) AS FLOAT)
            ELSE price END AS price, quantity, trading_platform
FROM valid, source, target
