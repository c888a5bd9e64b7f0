SELECT transaction_id, customer_id, product_id, store_id, qty AS quantity, transaction_date, batch_id, extracted_at FROM t_transactions WHERE qty > 0
