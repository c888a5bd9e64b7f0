SELECT transaction_id, customer_id, product_id, store_id, quantity, transaction_date, last_modified_on, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
           ORDER BY batch_id DESC, customer_id DESC, product_id DESC, store_id DESC, quantity DESC, transaction_date DESC) AS rn
  FROM bronze_transactions) WHERE rn = 1
