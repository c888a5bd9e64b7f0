SELECT w.store_id, w.week_start, CAST(w.amount AS DOUBLE) AS sales_amount, CAST(p.amount AS DOUBLE) AS prev_amount,
       CASE WHEN p.amount IS NULL OR p.amount = 0 THEN NULL
            ELSE (CAST(w.amount AS DOUBLE) - CAST(p.amount AS DOUBLE)) / CAST(p.amount AS DOUBLE) END AS growth
FROM (SELECT store_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, sum(amount_dec) AS amount
      FROM matched_sales GROUP BY ALL) w
LEFT JOIN (SELECT store_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, sum(amount_dec) AS amount
           FROM matched_sales GROUP BY ALL) p
  ON p.store_id = w.store_id AND p.week_start = w.week_start - INTERVAL 7 DAY
