SELECT customer_id, count(*) AS purchase_days, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_id, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
      FROM (SELECT DISTINCT customer_id, transaction_date FROM matched_sales))
GROUP BY customer_id HAVING count(*) >= 2
