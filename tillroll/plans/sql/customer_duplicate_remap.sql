SELECT batch_id, customer_id AS duplicate_id, min(survivor_id) AS survivor_id FROM (
  SELECT batch_id, customer_id,
         min(customer_id) OVER (PARTITION BY batch_id, first_name, last_name, email, phone, city, registration_date) AS survivor_id
  FROM valid_customers)
GROUP BY batch_id, customer_id
HAVING NOT bool_or(customer_id = survivor_id)
