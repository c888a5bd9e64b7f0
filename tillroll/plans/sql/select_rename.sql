SELECT customer_id, first_name, last_name, email, phone, city, registration_date FROM raw_customers
