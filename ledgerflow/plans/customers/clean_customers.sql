-- Tokens to null, three columns dropped, equal rows merged, incomplete rows dropped.
SELECT DISTINCT customer_id, customer_fullname, email_of_customer, address_of_customer, active_bool, create_date, phone_of_customer, district, postal_code, city_customer, country_customer
FROM ({normalize_missing})
WHERE customer_id IS NOT NULL
  AND customer_fullname IS NOT NULL
  AND email_of_customer IS NOT NULL
  AND address_of_customer IS NOT NULL
  AND active_bool IS NOT NULL
  AND create_date IS NOT NULL
  AND phone_of_customer IS NOT NULL
  AND district IS NOT NULL
  AND postal_code IS NOT NULL
  AND city_customer IS NOT NULL
  AND country_customer IS NOT NULL
