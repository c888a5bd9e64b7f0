SELECT m.month,
       count(*) FILTER (WHERE m.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE m.month > f.first_month) AS returning_customers,
       CAST(coalesce(sum(m.spent) FILTER (WHERE m.month = f.first_month), 0) AS DOUBLE) AS new_amount,
       CAST(coalesce(sum(m.spent) FILTER (WHERE m.month > f.first_month), 0) AS DOUBLE) AS returning_amount
FROM (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(amount_dec) AS spent
      FROM matched_sales GROUP BY ALL) m
JOIN (SELECT customer_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS first_month
      FROM matched_sales GROUP BY customer_id) f ON f.customer_id = m.customer_id
GROUP BY m.month
