SELECT store_id, transaction_date, day_amount, store_mean, store_stddev FROM (
  SELECT store_id, transaction_date, CAST(amount AS DOUBLE) AS day_amount,
         avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY store_id) AS store_mean,
         coalesce(stddev_pop(CAST(amount AS DOUBLE)) OVER (PARTITION BY store_id), 0) AS store_stddev
  FROM (SELECT store_id, transaction_date, sum(amount_dec) AS amount FROM matched_sales GROUP BY ALL))
WHERE day_amount > store_mean + 3 * store_stddev
