SELECT * FROM raw_customers
WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND phone IS NOT NULL AND city IS NOT NULL AND registration_date IS NOT NULL
