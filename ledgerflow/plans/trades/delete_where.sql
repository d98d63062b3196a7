WITH valid AS ({valid_trades})
SELECT * FROM valid WHERE NOT coalesce(quantity > 5000, false)
