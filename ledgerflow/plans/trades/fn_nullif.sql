SELECT transaction_id, NULLIF(price, CAST(12933.6 AS FLOAT)) AS priceValue FROM stocktrade
