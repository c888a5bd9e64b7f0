SELECT transaction_id, customer_id, product_id, store_id, quantity, tdate AS transaction_date, batch_id, extracted_at FROM t_transactions WHERE tdate < DATE '2026-06-18'
