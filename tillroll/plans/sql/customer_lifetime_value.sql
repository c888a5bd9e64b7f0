SELECT c.customer_id, s.first_purchase, s.last_purchase, coalesce(s.purchases, 0) AS purchases,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units, CAST(coalesce(s.spent, 0) AS DOUBLE) AS sales_amount,
       CAST(s.spent AS DOUBLE) / s.purchases AS avg_amount
FROM silver_customers c
LEFT JOIN (SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
                  count(*) AS purchases, sum(quantity) AS units, sum(amount_dec) AS spent
           FROM matched_sales GROUP BY customer_id) s ON s.customer_id = c.customer_id
