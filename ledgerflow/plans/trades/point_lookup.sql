WITH valid AS ({valid_trades})
SELECT * FROM valid WHERE transaction_id = (SELECT min(transaction_id) FROM valid)
