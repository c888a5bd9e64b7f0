SELECT store_id, transaction_date, CAST(amount AS DOUBLE) AS day_amount,
       CAST(sum(amount) OVER (PARTITION BY store_id ORDER BY transaction_date) AS DOUBLE) AS running_amount
FROM (SELECT store_id, transaction_date, sum(amount_dec) AS amount FROM matched_sales GROUP BY store_id, transaction_date)
