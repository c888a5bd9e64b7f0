SELECT transaction_id, batch_id, customer_id, product_id, store_id,
       concat_ws(',',
         CASE WHEN customer_id NOT IN (SELECT customer_id FROM silver_customers) THEN 'customer' END,
         CASE WHEN product_id NOT IN (SELECT product_id FROM silver_products) THEN 'product' END,
         CASE WHEN store_id NOT IN (SELECT store_id FROM silver_stores) THEN 'store' END) AS missing
FROM silver_transactions
WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)
   OR product_id NOT IN (SELECT product_id FROM silver_products)
   OR store_id NOT IN (SELECT store_id FROM silver_stores)
