-- Name and phone of customers with a home-market profile.
SELECT DISTINCT code AS customer_code, name AS customer_name, mobile_country_code, mobile_number
FROM customer_profiles WHERE global_entity_id = 'HOME_BD'
