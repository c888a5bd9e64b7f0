SELECT t.store_id, t.transaction_id, t.customer_id, t.product_id, t.quantity, t.transaction_date, t.last_modified_on, t.batch_id,
       s.store_name, s.location
FROM silver_transactions t JOIN silver_stores s ON s.store_id = t.store_id
