SELECT t.transaction_id, t.batch_id, t.customer_id AS original_customer_id, r.survivor_id,
       r.survivor_id IN (SELECT customer_id FROM silver_customers) AS survivor_known
FROM silver_transactions t
JOIN (SELECT duplicate_id, min(survivor_id) AS survivor_id FROM (
        SELECT batch_id, customer_id AS duplicate_id, min(survivor_id) AS survivor_id FROM (
          SELECT batch_id, customer_id,
                 min(customer_id) OVER (PARTITION BY batch_id, first_name, last_name, email, phone, city, registration_date) AS survivor_id
          FROM valid_customers)
        GROUP BY batch_id, customer_id HAVING NOT bool_or(customer_id = survivor_id))
      GROUP BY duplicate_id) r ON r.duplicate_id = t.customer_id
WHERE t.customer_id NOT IN (SELECT customer_id FROM silver_customers)
