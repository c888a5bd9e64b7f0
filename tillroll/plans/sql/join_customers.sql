SELECT * FROM silver_transactions WHERE customer_id IN (SELECT customer_id FROM silver_customers)
