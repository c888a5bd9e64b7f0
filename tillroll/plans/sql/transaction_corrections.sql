SELECT transaction_id, count(DISTINCT (customer_id, product_id, store_id, quantity, transaction_date)) AS versions,
       CAST(min(batch_id) AS INTEGER) AS first_batch_id, CAST(max(batch_id) AS INTEGER) AS last_batch_id,
       count(DISTINCT batch_id) AS batches
FROM bronze_transactions GROUP BY transaction_id
HAVING count(DISTINCT (customer_id, product_id, store_id, quantity, transaction_date)) >= 2
