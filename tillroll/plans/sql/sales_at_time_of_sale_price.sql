SELECT m.transaction_id, m.batch_id, m.product_id, m.transaction_date, m.quantity, v.price AS price_at_sale,
       CAST(CAST(m.quantity AS DECIMAL(20,0)) * CAST(v.price AS DECIMAL(18,4)) AS DOUBLE) AS amount_at_sale
FROM matched_sales m
JOIN (SELECT product_id, price, last_modified_on AS valid_from,
             row_number() OVER (PARTITION BY product_id ORDER BY batch_id) AS k,
             lead(last_modified_on) OVER (PARTITION BY product_id ORDER BY batch_id) AS valid_to
      FROM changes_products WHERE changed) v
  ON v.product_id = m.product_id
 AND (v.k = 1 OR CAST(timezone('UTC', v.valid_from) AS DATE) <= m.transaction_date)
 AND (v.valid_to IS NULL OR m.transaction_date < CAST(timezone('UTC', v.valid_to) AS DATE))
