WITH companies AS ({published_companies}),
updated AS (SELECT tickerSymbol,
                   CASE WHEN tickerSymbol LIKE 'N%' THEN company_name || ' (Fresher Data Engineer)' ELSE company_name END
                     AS company_name
            FROM companies)
SELECT * FROM updated WHERE (SELECT max(length(company_name)) FROM updated) <= 255
UNION ALL
SELECT * FROM companies WHERE (SELECT max(length(company_name)) FROM updated) > 255
