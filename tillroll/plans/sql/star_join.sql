SELECT transaction_id, customer_id, product_id, store_id, quantity, transaction_date, batch_id,
       product_name, category, price, store_name, location, CAST(amount_dec AS DOUBLE) AS amount
FROM matched_sales
