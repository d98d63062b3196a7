SELECT customer_id, count(*) AS n_rows, count(DISTINCT address_of_customer) AS n_addresses
FROM ({clean_customers})
GROUP BY customer_id HAVING count(*) >= 2
