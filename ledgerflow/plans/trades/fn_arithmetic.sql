WITH valid AS ({valid_trades})
SELECT transaction_id, CAST(price AS DOUBLE) + quantity AS added, CAST(price AS DOUBLE) - quantity AS subtracted,
       CAST(price AS DOUBLE) * quantity AS multiplied, CAST(price AS DOUBLE) / quantity AS divided FROM valid
