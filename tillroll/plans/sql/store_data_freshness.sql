SELECT s.store_id, f.last_sale_date, CAST(f.last_batch_id AS INTEGER) AS last_batch_id,
       CAST(DATE '2026-06-18' - f.last_sale_date AS INTEGER) AS days_since_last_sale
FROM silver_stores s
LEFT JOIN (SELECT store_id, max(transaction_date) AS last_sale_date, max(batch_id) AS last_batch_id
           FROM silver_transactions GROUP BY store_id) f ON f.store_id = s.store_id
