SELECT store_id, CAST(amount AS DOUBLE) AS sales_amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) AS share
FROM (SELECT store_id, sum(amount_dec) AS amount FROM matched_sales GROUP BY store_id)
