SELECT transaction_id, COALESCE(price, CAST(34548 AS FLOAT)) AS bonus_value FROM stocktrade
