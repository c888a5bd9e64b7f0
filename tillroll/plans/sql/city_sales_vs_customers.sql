SELECT c.city, count(*) AS customers, count(s.spent) AS buyers,
       CAST(coalesce(sum(s.spent), 0) AS DOUBLE) AS sales_amount
FROM silver_customers c
LEFT JOIN (SELECT customer_id, sum(amount_dec) AS spent FROM matched_sales GROUP BY customer_id) s
  ON s.customer_id = c.customer_id
GROUP BY c.city
