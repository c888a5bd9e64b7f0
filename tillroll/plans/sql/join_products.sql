SELECT t.product_id, t.transaction_id, t.customer_id, t.store_id, t.quantity, t.transaction_date, t.last_modified_on, t.batch_id,
       p.product_name, p.category, p.price
FROM silver_transactions t JOIN silver_products p ON p.product_id = t.product_id
