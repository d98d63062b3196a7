-- Runs of equal neighbouring states of each customer, in order of the surrogate key.
WITH details AS (
  SELECT customer_id, customer_key, customer_fullname, email_of_customer, address_of_customer, active_bool, create_date,
         phone_of_customer, district, postal_code, city_customer, country_customer
  FROM ({normalize_missing})
), states AS (
  SELECT *, row(customer_fullname, email_of_customer, address_of_customer, active_bool, create_date, phone_of_customer,
                 district, postal_code, city_customer, country_customer) AS state
  FROM details WHERE NOT (customer_id IS NULL OR customer_fullname IS NULL OR email_of_customer IS NULL
    OR address_of_customer IS NULL OR active_bool IS NULL OR create_date IS NULL OR phone_of_customer IS NULL
    OR district IS NULL OR postal_code IS NULL OR city_customer IS NULL OR country_customer IS NULL)
), marked AS (
  SELECT *, CAST(state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY customer_key) AS INTEGER) AS changed
  FROM states
), numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY customer_id ORDER BY customer_key) AS INTEGER) AS version FROM marked
), versions AS (
  SELECT * EXCLUDE (customer_key, state, changed), min(customer_key) AS first_key FROM numbered GROUP BY ALL
)
SELECT customer_id, version, first_key, version = max(version) OVER (PARTITION BY customer_id) AS is_current, customer_fullname,
       email_of_customer, address_of_customer, active_bool, create_date, phone_of_customer, district, postal_code,
       city_customer, country_customer
FROM versions
