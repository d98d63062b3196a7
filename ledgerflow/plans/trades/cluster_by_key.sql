WITH valid AS ({valid_trades})
SELECT * FROM valid
