SELECT customer_id, customer_fullname, email_of_customer, address_of_customer, active_bool, create_date, phone_of_customer, district, postal_code, city_customer, country_customer FROM customer_detail
