SELECT city, trim(city, ' ') AS city_trimmed, last_name, trim(last_name, ' ') AS last_name_trimmed FROM raw_customers
