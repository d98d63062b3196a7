-- All well-formed requests netted per trade; the batch is rejected if any source ends below
-- its total rounded debits or any changed trade breaks the rules.
WITH valid AS ({valid_trades}),
req AS (SELECT DISTINCT * FROM transfer_requests),
good AS (SELECT * FROM req
         WHERE to_id IS NOT NULL AND from_id IN (SELECT transaction_id FROM valid)
           AND to_id IN (SELECT transaction_id FROM valid) AND from_id <> to_id AND debit > 0 AND credit > 0),
moves AS (SELECT from_id AS id, CAST(0 AS BIGINT) AS credits, CAST(round(debit) AS BIGINT) AS debits FROM good
          UNION ALL SELECT to_id, CAST(round(credit) AS BIGINT), CAST(0 AS BIGINT) FROM good),
net AS (SELECT id, sum(credits) AS credits, sum(debits) AS debits FROM moves GROUP BY id),
new AS (SELECT v.transaction_id, v.tickerSymbol, v.tradeType, v.price,
               CASE WHEN n.id IS NULL THEN v.quantity ELSE CAST(v.quantity + n.credits - n.debits AS INTEGER) END AS quantity,
               v.trading_platform, n.id AS touched, n.debits
        FROM valid v LEFT JOIN net n ON v.transaction_id = n.id),
bad AS (SELECT count(*) AS c FROM new
        WHERE touched IS NOT NULL AND ((debits > 0 AND quantity < debits)
              OR NOT (quantity > 0 AND CAST(price AS DOUBLE) > CAST(quantity AS DOUBLE))))
SELECT transaction_id, tickerSymbol, tradeType, price, quantity, trading_platform FROM new
WHERE (SELECT c FROM bad) = 0
UNION ALL
SELECT * FROM valid WHERE (SELECT c FROM bad) > 0
