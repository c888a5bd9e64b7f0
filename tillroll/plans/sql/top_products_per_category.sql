SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, CAST(amount AS DOUBLE) AS sales_amount FROM (
  SELECT category, product_id, product_name, amount,
         row_number() OVER (PARTITION BY category ORDER BY amount DESC, product_id ASC) AS rank
  FROM (SELECT category, product_id, product_name, sum(amount_dec) AS amount
        FROM matched_sales GROUP BY category, product_id, product_name))
WHERE rank <= 10
