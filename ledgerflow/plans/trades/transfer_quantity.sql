-- Move 100 quantity; the source must hold at least 100 after the debit.
-- Source and target are the smallest ids that allow it.
WITH valid AS ({valid_trades}),
source AS (
  SELECT min(transaction_id) AS id FROM valid
  WHERE CAST(round(CAST(quantity AS DOUBLE) + (-100)) AS INTEGER) >= 100
    AND price > 0 AND CAST(round(CAST(quantity AS DOUBLE) + (-100)) AS INTEGER) > 0 AND CAST(price AS DOUBLE) > CAST(CAST(round(CAST(quantity AS DOUBLE) + (-100)) AS INTEGER) AS DOUBLE)
),
target AS (
  SELECT min(transaction_id) AS id FROM valid
  WHERE transaction_id <> (SELECT id FROM source)
    AND price > 0 AND CAST(round(CAST(quantity AS DOUBLE) + (100)) AS INTEGER) > 0 AND CAST(price AS DOUBLE) > CAST(CAST(round(CAST(quantity AS DOUBLE) + (100)) AS INTEGER) AS DOUBLE)
)
SELECT transaction_id, tickerSymbol, tradeType, price, CASE WHEN transaction_id = source.id THEN CAST(round(CAST(quantity AS DOUBLE) + (-100)) AS INTEGER)
            WHEN transaction_id = target.id THEN CAST(round(CAST(quantity AS DOUBLE) + (100)) AS INTEGER)
            ELSE quantity END AS quantity, trading_platform
FROM valid, source, target
