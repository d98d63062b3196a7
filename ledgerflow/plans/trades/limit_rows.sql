WITH valid AS ({valid_trades})
SELECT * FROM valid ORDER BY transaction_id LIMIT 100
