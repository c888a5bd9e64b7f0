SELECT transaction_id, product_id, pid AS product_id_value, quantity, qty AS quantity_value, transaction_date, tdate AS transaction_date_value FROM t_transactions
