SELECT transaction_id, CASE WHEN price < 2000 THEN 'Low' WHEN price < 50000 THEN 'Medium' ELSE 'High' END AS priceCategory FROM stocktrade
