WITH valid AS ({valid_trades}), companies AS ({published_companies})
SELECT v.tickerSymbol, c.company_name,
       count(*) FILTER (WHERE tradeType = 'BUY') AS buys,
       count(*) FILTER (WHERE tradeType = 'SELL') AS sells,
       CAST(coalesce(sum(quantity) FILTER (WHERE tradeType = 'BUY'), 0) AS BIGINT) AS bought_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE tradeType = 'SELL'), 0) AS BIGINT) AS sold_quantity,
       sum(CAST(price AS DOUBLE)) AS traded_value
FROM valid v JOIN companies c ON v.tickerSymbol = c.tickerSymbol
GROUP BY v.tickerSymbol, c.company_name
